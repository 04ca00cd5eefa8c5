SELECT
  tconst, primary_title, title_type, release_year, average_rating, num_votes,
  (SELECT count(*) FROM genre_links WHERE title_key = t.title_key) AS genre_count,
  (SELECT count(DISTINCT name_key) FROM gold_bridge_title_crew
   WHERE title_key = t.title_key AND crew_key = 1) AS director_count,
  (SELECT count(DISTINCT name_key) FROM gold_bridge_title_crew
   WHERE title_key = t.title_key AND crew_key = 2) AS writer_count,
  (SELECT count(DISTINCT name_key) FROM gold_dim_principals
   WHERE title_key = t.title_key) AS credited_people,
  (SELECT count(DISTINCT region_key) FROM gold_bridge_akas
   WHERE title_key = t.title_key AND region_key <> -9999) AS region_count,
  (SELECT count(DISTINCT language_key) FROM gold_bridge_akas
   WHERE title_key = t.title_key AND language_key <> -9999) AS language_count,
  (SELECT count(DISTINCT e.title_key) FROM gold_fact_episodes e
   WHERE series_title_key = t.title_key) AS episode_count
FROM titles_with_ratings t
