SELECT
  dataset,
  column_name,
  count(*) AS total_rows,
  count(*) - count(cell) AS null_count,
  ((null_count * 20000 + total_rows) // (2 * total_rows)) / 100 AS null_pct,
  count(DISTINCT cell) AS unique_count,
  ((unique_count * 20000 + total_rows) // (2 * total_rows)) / 100 AS cardinality_pct,
  count(*) FILTER (trim(cell, ' ') = '') AS empty_string_count,
  count(*) FILTER (lower(trim(cell, ' ')) = 'none') AS none_literal_count,
  count(*) FILTER (lower(trim(cell, ' ')) = 'unknown') AS unknown_literal_count,
  null_pct > 0 OR empty_string_count > 0 OR none_literal_count > 0 AS flagged
FROM source_cells
GROUP BY dataset, column_name
