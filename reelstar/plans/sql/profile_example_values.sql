SELECT
  dataset,
  column_name,
  (row_number() OVER (
    PARTITION BY dataset, column_name ORDER BY key1 NULLS LAST, key2 NULLS LAST, cell
  ))::INTEGER AS place,
  cell AS example
FROM source_cells
WHERE cell IS NOT NULL
QUALIFY place <= 5
