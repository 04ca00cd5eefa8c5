SELECT
  row_number() OVER (ORDER BY title_key, crew_key, name_key) AS title_crew_key,
  crew_key,
  title_key,
  name_key
FROM listed_crew
JOIN gold_dim_title USING (tconst)
JOIN gold_dim_name USING (nconst)
