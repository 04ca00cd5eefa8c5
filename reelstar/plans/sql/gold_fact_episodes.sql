SELECT
  row_number() OVER (
    ORDER BY s.title_key, t.title_key, season_number, episode_number
  ) AS episode_key,
  t.title_key,
  s.title_key AS series_title_key,
  season_number,
  episode_number
FROM silver_title_episode e
JOIN gold_dim_title t ON t.tconst = e.tconst
JOIN gold_dim_title s ON s.tconst = e.parent_tconst
