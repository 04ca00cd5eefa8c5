SELECT
  recorded_at::DATE AS reading_date,
  genre_name,
  count(*) AS readings,
  avg(average_rating::VARCHAR::DOUBLE) AS mean_rating,
  max(num_votes) AS most_votes
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM usable_readings)
JOIN gold_dim_title USING (tconst)
JOIN genre_links USING (title_key)
GROUP BY ALL
