SELECT * FROM (
  SELECT 'dim_principals', principal_key, 'title_key', 'dim_title', title_key
  FROM gold_dim_principals
  UNION ALL
  SELECT 'dim_principals', principal_key, 'name_key', 'dim_name', name_key
  FROM gold_dim_principals
  UNION ALL
  SELECT 'fact_title_ratings', rating_key, 'title_key', 'dim_title', title_key
  FROM gold_fact_title_ratings
  UNION ALL
  SELECT 'fact_episodes', episode_key, 'title_key', 'dim_title', title_key
  FROM gold_fact_episodes
  UNION ALL
  SELECT 'fact_episodes', episode_key, 'series_title_key', 'dim_title', series_title_key
  FROM gold_fact_episodes
  UNION ALL
  SELECT 'bridge_title_genre', title_genre_key, 'title_key', 'dim_title', title_key
  FROM gold_bridge_title_genre
  UNION ALL
  SELECT 'bridge_title_genre', title_genre_key, 'genre_key', 'dim_genre', genre_key
  FROM gold_bridge_title_genre
  UNION ALL
  SELECT 'bridge_profession', title_profession_key, 'name_key', 'dim_name', name_key
  FROM gold_bridge_profession
  UNION ALL
  SELECT 'bridge_profession', title_profession_key, 'profession_key', 'dim_profession', profession_key
  FROM gold_bridge_profession
  UNION ALL
  SELECT 'bridge_title_crew', title_crew_key, 'title_key', 'dim_title', title_key
  FROM gold_bridge_title_crew
  UNION ALL
  SELECT 'bridge_title_crew', title_crew_key, 'name_key', 'dim_name', name_key
  FROM gold_bridge_title_crew
  UNION ALL
  SELECT 'bridge_title_crew', title_crew_key, 'crew_key', 'dim_crew', crew_key
  FROM gold_bridge_title_crew
  UNION ALL
  SELECT 'bridge_akas', title_akas_key, 'title_key', 'dim_title', title_key
  FROM gold_bridge_akas
  UNION ALL
  SELECT 'bridge_akas', title_akas_key, 'region_key', 'dim_region', region_key
  FROM gold_bridge_akas
  UNION ALL
  SELECT 'bridge_akas', title_akas_key, 'language_key', 'dim_language', language_key
  FROM gold_bridge_akas
) pointers(table_name, row_key, column_name, dimension, member_key)
