SELECT *, if(observed = expected, 'PASS', 'FAIL') AS status
FROM (
  SELECT
    'row_count' AS check_name, table_name, '' AS column_name,
    loaded_rows AS observed, exported_rows AS expected
  FROM warehouse_load
  UNION ALL
  SELECT 'duplicate_pks', table_name, '', any_value(loaded_rows) - count(DISTINCT row_key), 0
  FROM warehouse_load LEFT JOIN loaded_keys USING (table_name)
  GROUP BY table_name
  UNION ALL
  SELECT 'null_pks', table_name, '', any_value(loaded_rows) - count(row_key), 0
  FROM warehouse_load LEFT JOIN loaded_keys USING (table_name)
  GROUP BY table_name
  UNION ALL
  SELECT
    'orphans', p.table_name, p.column_name,
    count(*) FILTER (child.row_key IS NOT NULL AND parent.row_key IS NULL), 0
  FROM star_pointers p
  LEFT JOIN loaded_keys child ON child.table_name = p.table_name AND child.row_key = p.row_key
  LEFT JOIN loaded_keys parent ON parent.table_name = p.dimension AND parent.row_key = p.member_key
  GROUP BY p.table_name, p.column_name
)
