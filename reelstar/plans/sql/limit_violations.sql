SELECT dimension AS table_name, 'genre_name' AS column_name, member_key AS row_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_genre' AND length(member) > 100
UNION ALL
SELECT dimension, 'profession', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_profession' AND length(member) > 200
UNION ALL
SELECT dimension, 'crew_role', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_crew' AND length(member) > 50
UNION ALL
SELECT dimension, 'region_code', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_region' AND length(member) > 10
UNION ALL
SELECT dimension, 'region_description', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_region' AND length(description) > 200
UNION ALL
SELECT dimension, 'language_code', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_language' AND length(member) > 10
UNION ALL
SELECT dimension, 'language_description', member_key
FROM gold_fixed_dimensions WHERE dimension = 'dim_language' AND length(description) > 200
UNION ALL
SELECT 'dim_name', 'nconst', name_key
FROM gold_dim_name WHERE length(nconst) > 20
UNION ALL
SELECT 'dim_name', 'primary_name', name_key
FROM gold_dim_name WHERE length(primary_name) > 500
UNION ALL
SELECT 'dim_title', 'tconst', title_key
FROM gold_dim_title WHERE length(tconst) > 20
UNION ALL
SELECT 'dim_title', 'title_type', title_key
FROM gold_dim_title WHERE length(title_type) > 50
UNION ALL
SELECT 'dim_title', 'primary_title', title_key
FROM gold_dim_title WHERE length(primary_title) > 1000
UNION ALL
SELECT 'dim_title', 'original_title', title_key
FROM gold_dim_title WHERE length(original_title) > 1000
UNION ALL
SELECT 'dim_principals', 'category', principal_key
FROM gold_dim_principals WHERE length(category) > 100
UNION ALL
SELECT 'dim_principals', 'job', principal_key
FROM gold_dim_principals WHERE length(job) > 1000
UNION ALL
SELECT 'dim_principals', 'characters', principal_key
FROM gold_dim_principals WHERE length(characters) > 2000
UNION ALL
SELECT 'bridge_akas', 'akas_title', title_akas_key
FROM gold_bridge_akas WHERE length(akas_title) > 2000
UNION ALL
SELECT 'dim_title', 'is_adult', title_key
FROM gold_dim_title WHERE is_adult NOT BETWEEN -9 AND 9
UNION ALL
SELECT 'bridge_akas', 'is_original_title', title_akas_key
FROM gold_bridge_akas WHERE is_original_title NOT BETWEEN -9 AND 9
UNION ALL
SELECT 'dim_principals', 'ordering', principal_key
FROM gold_dim_principals WHERE ordering IS NULL
UNION ALL
SELECT 'fact_title_ratings', 'average_rating', rating_key
FROM gold_fact_title_ratings WHERE average_rating IS NULL
UNION ALL
SELECT 'fact_title_ratings', 'num_votes', rating_key
FROM gold_fact_title_ratings WHERE num_votes IS NULL
