SELECT
  dataset,
  column_name,
  count(cell) AS filled_count,
  count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS numeric_count,
  numeric_count * 5 > filled_count * 4 AS likely_numeric
FROM source_cells
GROUP BY dataset, column_name
