SELECT table_name, column_name, rule_name, allowed, count(row_key) AS violations
FROM (VALUES
  ('dim_genre', 'genre_name', 'max_length', 100),
  ('dim_profession', 'profession', 'max_length', 200),
  ('dim_crew', 'crew_role', 'max_length', 50),
  ('dim_region', 'region_code', 'max_length', 10),
  ('dim_region', 'region_description', 'max_length', 200),
  ('dim_language', 'language_code', 'max_length', 10),
  ('dim_language', 'language_description', 'max_length', 200),
  ('dim_name', 'nconst', 'max_length', 20),
  ('dim_name', 'primary_name', 'max_length', 500),
  ('dim_title', 'tconst', 'max_length', 20),
  ('dim_title', 'title_type', 'max_length', 50),
  ('dim_title', 'primary_title', 'max_length', 1000),
  ('dim_title', 'original_title', 'max_length', 1000),
  ('dim_principals', 'category', 'max_length', 100),
  ('dim_principals', 'job', 'max_length', 1000),
  ('dim_principals', 'characters', 'max_length', 2000),
  ('bridge_akas', 'akas_title', 'max_length', 2000),
  ('dim_title', 'is_adult', 'max_digits', 1),
  ('bridge_akas', 'is_original_title', 'max_digits', 1),
  ('dim_principals', 'ordering', 'not_null', NULL),
  ('fact_title_ratings', 'average_rating', 'not_null', NULL),
  ('fact_title_ratings', 'num_votes', 'not_null', NULL)
) rules(table_name, column_name, rule_name, allowed)
LEFT JOIN limit_violations USING (table_name, column_name)
GROUP BY ALL
