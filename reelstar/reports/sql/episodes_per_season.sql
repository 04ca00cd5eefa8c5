SELECT tconst AS series_tconst, primary_title AS series_title, season_number, count(*) AS episode_count
FROM gold_fact_episodes
JOIN gold_dim_title s ON s.title_key = series_title_key
WHERE season_number <> -9999
GROUP BY ALL
