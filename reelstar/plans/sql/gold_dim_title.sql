SELECT
  row_number() OVER (ORDER BY tconst) AS title_key,
  *,
  '2024-01-01 00:00:00' AS effective_date,
  '9999-12-31 00:00:00' AS end_date,
  true AS is_current
FROM (
  SELECT DISTINCT ON (tconst)
    tconst, title_type, primary_title, original_title, is_adult,
    start_year AS release_year, end_year, runtime_minutes
  FROM silver_title_basics
  ORDER BY ALL
)
