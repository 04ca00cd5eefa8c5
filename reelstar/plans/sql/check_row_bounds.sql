SELECT
  table_name,
  phase,
  row_count,
  min_rows::BIGINT AS min_rows,
  max_rows::BIGINT AS max_rows,
  if(row_count BETWEEN min_rows AND max_rows, 'PASS', 'FAIL') AS status,
  bool_and(status = 'PASS') OVER (PARTITION BY phase) AS phase_passed
FROM (VALUES
  ('dim_genre', 1, 20, 35),
  ('dim_profession', 1, 40, 55),
  ('dim_crew', 1, 2, 2),
  ('dim_region', 1, 200, 300),
  ('dim_language', 1, 150, 220),
  ('dim_name', 2, 14e6, 16e6),
  ('dim_title', 2, 11e6, 13e6),
  ('bridge_title_genre', 3, 15e6, 22e6),
  ('bridge_profession', 3, 15e6, 25e6),
  ('bridge_title_crew', 3, 10e6, 35e6),
  ('bridge_akas', 3, 45e6, 60e6),
  ('dim_principals', 4, 90e6, 100e6),
  ('fact_title_ratings', 4, 1.5e6, 1.8e6),
  ('fact_episodes', 4, 8e6, 10e6)
) bounds(table_name, phase, min_rows, max_rows)
JOIN (SELECT table_name, count(*) AS row_count FROM star_keys GROUP BY ALL) USING (table_name)
