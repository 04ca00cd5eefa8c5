SELECT
  table_name,
  column_name,
  count(*) AS total_rows,
  count(*) FILTER (is_sentinel) AS sentinel_rows,
  ((sentinel_rows * 20000 + total_rows) // (2 * total_rows)) / 100 AS sentinel_pct
FROM (
  SELECT
    'silver_name_basics' AS table_name,
    COLUMNS(['primary_name', 'primary_profession', 'known_for_titles']) = 'Unknown',
    COLUMNS(['birth_year', 'death_year']) = -9999
  FROM silver_name_basics
  UNION ALL BY NAME
  SELECT
    'silver_title_basics' AS table_name,
    COLUMNS(['title_type', 'primary_title', 'original_title', 'genres']) = 'Unknown',
    COLUMNS(['start_year', 'end_year', 'runtime_minutes']) = -9999
  FROM silver_title_basics
  UNION ALL BY NAME
  SELECT 'silver_title_crew' AS table_name, COLUMNS(['directors', 'writers']) = 'Unknown'
  FROM silver_title_crew
  UNION ALL BY NAME
  SELECT 'silver_title_episode' AS table_name, COLUMNS(['season_number', 'episode_number']) = -9999
  FROM silver_title_episode
  UNION ALL BY NAME
  SELECT
    'silver_title_principals' AS table_name, COLUMNS(['category', 'job', 'characters']) = 'Unknown'
  FROM silver_title_principals
  UNION ALL BY NAME
  SELECT
    'silver_title_akas' AS table_name,
    COLUMNS(['title', 'region_code', 'language_code', 'aka_types', 'attributes']) = 'Unknown'
  FROM silver_title_akas
) UNPIVOT (is_sentinel FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY table_name, column_name
