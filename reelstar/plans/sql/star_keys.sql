SELECT dimension AS table_name, member_key AS row_key FROM gold_fixed_dimensions
UNION ALL SELECT 'dim_name', name_key FROM gold_dim_name
UNION ALL SELECT 'dim_title', title_key FROM gold_dim_title
UNION ALL SELECT 'bridge_title_genre', title_genre_key FROM gold_bridge_title_genre
UNION ALL SELECT 'bridge_profession', title_profession_key FROM gold_bridge_profession
UNION ALL SELECT 'bridge_title_crew', title_crew_key FROM gold_bridge_title_crew
UNION ALL SELECT 'bridge_akas', title_akas_key FROM gold_bridge_akas
UNION ALL SELECT 'dim_principals', principal_key FROM gold_dim_principals
UNION ALL SELECT 'fact_title_ratings', rating_key FROM gold_fact_title_ratings
UNION ALL SELECT 'fact_episodes', episode_key FROM gold_fact_episodes
