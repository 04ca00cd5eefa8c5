SELECT 'gold' AS layer, 'gold_' || table_name AS table_name, count(*) AS row_count
FROM star_keys GROUP BY ALL
UNION ALL SELECT 'bronze', 'bronze_name_basics', count(*) FROM name_basics
UNION ALL SELECT 'bronze', 'bronze_title_basics', count(*) FROM title_basics
UNION ALL SELECT 'bronze', 'bronze_title_akas', count(*) FROM title_akas
UNION ALL SELECT 'bronze', 'bronze_title_crew', count(*) FROM title_crew
UNION ALL SELECT 'bronze', 'bronze_title_episode', count(*) FROM title_episode
UNION ALL SELECT 'bronze', 'bronze_title_principals', count(*) FROM title_principals
UNION ALL SELECT 'bronze', 'bronze_title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'bronze', 'ref_region_codes', count(*) FROM ref_region_codes
UNION ALL SELECT 'bronze', 'ref_language_codes', count(*) FROM ref_language_codes
UNION ALL SELECT 'silver', 'silver_name_basics', count(*) FROM silver_name_basics
UNION ALL SELECT 'silver', 'silver_title_basics', count(*) FROM silver_title_basics
UNION ALL SELECT 'silver', 'silver_title_akas', count(*) FROM silver_title_akas
UNION ALL SELECT 'silver', 'silver_title_crew', count(*) FROM silver_title_crew
UNION ALL SELECT 'silver', 'silver_title_episode', count(*) FROM silver_title_episode
UNION ALL SELECT 'silver', 'silver_title_principals', count(*) FROM silver_title_principals
UNION ALL SELECT 'silver', 'silver_title_ratings', count(*) FROM silver_title_ratings
UNION ALL SELECT 'silver', 'silver_reject_log', count(*) FROM silver_reject_log
