-- Every title as each snapshot shows it, and how that differs from the sighting before.
SELECT
  *,
  lag(snapshot_at) OVER earlier IS NULL AS is_new,
  title_type <> lag(title_type) OVER earlier AS type_changed,
  is_adult <> lag(is_adult) OVER earlier AS adult_changed,
  release_year <> lag(release_year) OVER earlier AS year_changed,
  runtime_minutes <> lag(runtime_minutes) OVER earlier AS runtime_changed,
  NOT is_new AND (type_changed OR adult_changed OR year_changed OR runtime_changed) AS is_versioned,
  NOT is_new AND NOT is_versioned AND (
    primary_title <> lag(primary_title) OVER earlier
    OR original_title <> lag(original_title) OVER earlier
    OR end_year <> lag(end_year) OVER earlier
  ) AS is_corrected
FROM (
  SELECT
    TIMESTAMP '2024-01-01' AS snapshot_at,
    * EXCLUDE (title_key, effective_date, end_date, is_current)
  FROM gold_dim_title
  UNION ALL BY NAME
  (SELECT DISTINCT ON (snapshot_at, tconst) * FROM later_title_rows ORDER BY ALL)
)
WINDOW earlier AS (PARTITION BY tconst ORDER BY snapshot_at)
