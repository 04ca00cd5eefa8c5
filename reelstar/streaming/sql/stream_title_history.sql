SELECT
  tconst,
  (row_number() OVER (PARTITION BY tconst ORDER BY title_key))::INTEGER AS version_number,
  * EXCLUDE (title_key, tconst, modified_date)
FROM title_history_merge
