SELECT
  row_number() OVER (
    ORDER BY title_key, ordering NULLS FIRST, name_key, category, job, characters
  ) AS principal_key,
  *
FROM (
  SELECT
    name_key,
    title_key,
    TRY_CAST(ordering AS INTEGER) AS ordering,
    category,
    job,
    if(characters = '\N', 'Unknown',
       regexp_replace(regexp_replace(characters, '^\["', ''), '"\]$', '')) AS characters
  FROM silver_title_principals
  JOIN gold_dim_title USING (tconst)
  JOIN gold_dim_name USING (nconst)
)
