SELECT
  row_number() OVER (ORDER BY title_key, genre_order, member_key) AS title_genre_key,
  title_key,
  member_key AS genre_key,
  genre_order
FROM listed_genres
JOIN gold_dim_title USING (tconst)
JOIN gold_fixed_dimensions ON dimension = 'dim_genre' AND member = genre_name
WHERE genres <> 'Unknown'
