SELECT
  replace(b.table_name, 'bronze_', '') AS dataset,
  b.row_count AS bronze_rows,
  coalesce(r.row_count, 0) AS rejected_rows,
  s.row_count AS silver_rows,
  if(bronze_rows = rejected_rows + silver_rows, 'PASS', 'FAIL') AS status
FROM full_refresh b
JOIN full_refresh s ON s.layer = 'silver' AND s.table_name = replace(b.table_name, 'bronze', 'silver')
LEFT JOIN (SELECT source_table, count(*) AS row_count FROM silver_reject_log GROUP BY ALL) r
  ON r.source_table = b.table_name
WHERE b.layer = 'bronze'
