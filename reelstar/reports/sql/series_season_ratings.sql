SELECT
  *,
  lag(mean_rating IGNORE NULLS) OVER (PARTITION BY series_tconst ORDER BY season_number)
    AS previous_rating
FROM (
  SELECT
    s.tconst AS series_tconst,
    season_number,
    count(*) AS episodes,
    count(rating) AS rated_episodes,
    avg(rating) AS mean_rating,
    first(t.tconst ORDER BY rating DESC, t.tconst) FILTER (rating IS NOT NULL) AS best_episode
  FROM (SELECT DISTINCT series_title_key, season_number, title_key FROM gold_fact_episodes) e
  JOIN titles_with_ratings t ON t.title_key = e.title_key
  JOIN gold_dim_title s ON s.title_key = series_title_key
  WHERE season_number > 0
  GROUP BY ALL
)
