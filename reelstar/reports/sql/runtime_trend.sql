SELECT
  release_year,
  count(*) AS movies,
  count(runtime) AS timed_movies,
  min(runtime) AS min_runtime,
  avg(runtime) AS avg_runtime,
  max(runtime) AS max_runtime
FROM (SELECT *, nullif(runtime_minutes, -9999) AS runtime FROM gold_dim_title)
WHERE title_type = 'movie' AND release_year <> -9999
GROUP BY release_year
