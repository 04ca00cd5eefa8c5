SELECT
  runtime_minutes // 30 * 30 AS band_start,
  count(*) AS movies,
  count(*) / sum(count(*)) OVER () AS share
FROM gold_dim_title
WHERE title_type = 'movie' AND runtime_minutes >= 0
GROUP BY band_start
