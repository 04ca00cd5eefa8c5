SELECT tconst, primary_title, title_type, release_year, genre_order = 0 AS is_primary_genre
FROM gold_dim_title
JOIN genre_links USING (title_key)
WHERE genre_name = 'Drama'
