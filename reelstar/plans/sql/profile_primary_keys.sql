SELECT
  dataset,
  CASE dataset
    WHEN 'name_basics' THEN 'nconst'
    WHEN 'title_akas' THEN 'title_id,ordering'
    WHEN 'title_principals' THEN 'tconst,ordering'
    ELSE 'tconst'
  END AS key_columns,
  sum(copies)::BIGINT AS total_rows,
  sum(if(key1 IS NULL OR (key2 IS NULL AND dataset IN ('title_akas', 'title_principals')),
         copies, 0))::BIGINT AS null_rows,
  count(*) FILTER (copies > 1) AS duplicate_keys,
  total_rows - count(*) AS surplus_rows,
  null_rows = 0 AND duplicate_keys = 0 AS is_valid
FROM (
  SELECT dataset, key1, key2, count(*) // count(DISTINCT column_name) AS copies
  FROM source_cells
  GROUP BY ALL
)
GROUP BY dataset
