SELECT
  dataset,
  column_name,
  count(items) AS filled_rows,
  min(len(items))::INTEGER AS min_values,
  max(len(items))::INTEGER AS max_values,
  ((sum(len(items)) * 200 + filled_rows) // (2 * nullif(filled_rows, 0))) / 100 AS avg_values,
  len([item FOR item IN list_distinct(flatten(list(items))) IF trim(item, ' ') <> ''])
    AS distinct_values
FROM source_lists
GROUP BY dataset, column_name
