SELECT
  unnest(['episode_count', 'season_count']) AS measure,
  count(*) AS series_count,
  unnest([
    nullif(corr(episodes, rating), 'NaN'::DOUBLE), nullif(corr(seasons, rating), 'NaN'::DOUBLE)
  ]) AS correlation
FROM (
  SELECT
    rating,
    count(DISTINCT e.title_key) AS episodes,
    count(DISTINCT nullif(season_number, -9999)) AS seasons
  FROM gold_fact_episodes e
  JOIN titles_with_ratings s ON s.title_key = series_title_key
  WHERE rating IS NOT NULL
  GROUP BY series_title_key, rating
)
