SELECT t.*, average_rating, average_rating::VARCHAR::DOUBLE AS rating, num_votes
FROM gold_dim_title t
LEFT JOIN gold_fact_title_ratings USING (title_key)
