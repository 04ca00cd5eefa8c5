SELECT tconst, primary_title, title_type, is_adult, release_year, runtime_minutes
FROM gold_dim_title
WHERE release_year = 2023
