WITH resolved AS (
  SELECT
    name_key,
    title_key,
    TRY_CAST(ordering AS INTEGER) AS ordering,
    category,
    job,
    if(characters = '\N', 'Unknown',
       regexp_replace(regexp_replace(characters, '^\["', ''), '"\]$', '')) AS characters,
    snapshot_at
  FROM later_credit_rows
  JOIN gold_dim_title USING (tconst)
  JOIN gold_dim_name USING (nconst)
),
latest AS (
  SELECT
    * EXCLUDE (snapshot_at),
    strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') AS modified_date,
    min(snapshot_at) OVER (PARTITION BY title_key, ordering) AS first_seen
  FROM resolved
  WHERE ordering IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY title_key, ordering ORDER BY snapshot_at DESC, name_key, category, job, characters
  ) = 1
)
SELECT *, '2024-01-01 00:00:00' AS modified_date
FROM gold_dim_principals ANTI JOIN latest USING (title_key, ordering)
UNION ALL
SELECT principal_key, latest.* EXCLUDE (first_seen)
FROM gold_dim_principals JOIN latest USING (title_key, ordering)
UNION ALL
SELECT
  (SELECT count(*) FROM gold_dim_principals)
    + row_number() OVER (ORDER BY first_seen, title_key, ordering),
  * EXCLUDE (first_seen)
FROM latest ANTI JOIN gold_dim_principals USING (title_key, ordering)
