SELECT
  genre_name,
  count(*) AS titles,
  count(rating) AS rated_titles,
  avg(rating) AS mean_rating,
  coalesce(sum(num_votes) FILTER (rating IS NOT NULL), 0)::BIGINT AS total_votes,
  sum(rating * num_votes) / nullif(total_votes, 0) AS weighted_rating
FROM titles_with_ratings
JOIN genre_links USING (title_key)
GROUP BY genre_name
