SELECT
  'v_' || table_name AS view_name,
  count(*) AS row_count,
  max(row_key) AS highest_key,
  '2024-01-01 00:00:00.123000' AS loaded_at
FROM star_keys
GROUP BY table_name
