SELECT
  e.table_name,
  count(*) AS exported_rows,
  count(*) - count(l.row_key) AS refused_rows,
  count(l.row_key) AS loaded_rows,
  coalesce(sum(l.row_key), 0)::BIGINT AS key_sum
FROM star_keys e
LEFT JOIN loaded_keys l ON l.table_name = e.table_name AND l.row_key = e.row_key
GROUP BY ALL
