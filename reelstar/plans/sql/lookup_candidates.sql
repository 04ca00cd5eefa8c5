-- Every row offered to a table that can drop rows, with the keys that it looks up.
SELECT 'dim_principals' AS table_name, tconst AS title, NULL AS series, nconst AS person
FROM silver_title_principals
UNION ALL SELECT 'bridge_title_crew', tconst, NULL, nconst FROM listed_crew
UNION ALL SELECT 'fact_episodes', tconst, parent_tconst, NULL FROM silver_title_episode
UNION ALL SELECT 'bridge_akas', title_id, NULL, NULL FROM silver_title_akas
UNION ALL SELECT 'fact_title_ratings', tconst, NULL, NULL FROM silver_title_ratings
