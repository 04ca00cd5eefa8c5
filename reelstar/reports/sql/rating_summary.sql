SELECT
  count(rating_key) AS rated_titles,
  min(average_rating)::VARCHAR::DOUBLE AS min_rating,
  max(average_rating)::VARCHAR::DOUBLE AS max_rating,
  round(avg(average_rating::VARCHAR::DECIMAL(18, 7))::DECIMAL(25, 12), 2)::DOUBLE AS avg_rating,
  sum(num_votes)::BIGINT AS total_votes,
  count(*) AS total_titles,
  ((rated_titles * 2000 + total_titles) // (2 * nullif(total_titles, 0))) / 10 AS coverage_pct
FROM gold_dim_title
LEFT JOIN gold_fact_title_ratings USING (title_key)
