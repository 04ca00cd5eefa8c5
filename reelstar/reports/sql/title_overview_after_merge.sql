WITH codes AS (
  SELECT dimension, lower(member) AS code
  FROM gold_fixed_dimensions
  GROUP BY ALL
  HAVING min(member_key) <> -9999
)
SELECT
  title_key, tconst, primary_title, title_type, release_year, average_rating, num_votes,
  (SELECT count(DISTINCT member) FROM genre_profession_merge
   WHERE table_name = 'gold_bridge_title_genre' AND owner_key = t.title_key) AS genre_count,
  (SELECT count(DISTINCT name_key) FROM merged_crew
   WHERE title_key = t.title_key AND crew_key = 1) AS director_count,
  (SELECT count(DISTINCT name_key) FROM merged_crew
   WHERE title_key = t.title_key AND crew_key = 2) AS writer_count,
  (SELECT count(DISTINCT name_key) FROM merged_credits
   WHERE title_key = t.title_key) AS credited_people,
  (SELECT count(DISTINCT code) FROM silver_title_akas JOIN codes ON code = lower(region_code)
   WHERE title_id = t.tconst AND dimension = 'dim_region') AS region_count,
  (SELECT count(DISTINCT code) FROM silver_title_akas JOIN codes ON code = lower(language_code)
   WHERE title_id = t.tconst AND dimension = 'dim_language') AS language_count,
  (SELECT count(DISTINCT e.title_key) FROM merged_episodes e
   WHERE series_title_key = t.title_key) AS episode_count
FROM current_titles t
LEFT JOIN silver_title_ratings USING (tconst)
