SELECT row_number() OVER (ORDER BY title_key) AS rating_key, title_key, average_rating, num_votes
FROM silver_title_ratings
JOIN gold_dim_title USING (tconst)
