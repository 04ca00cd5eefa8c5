SELECT
  release_year,
  genre_name,
  (row_number() OVER (
    PARTITION BY release_year, genre_name ORDER BY rating DESC, num_votes DESC, tconst
  ))::INTEGER AS place,
  tconst, primary_title, average_rating, num_votes
FROM titles_with_ratings
JOIN genre_links USING (title_key)
WHERE title_type = 'movie' AND release_year <> -9999 AND rating IS NOT NULL AND num_votes >= 1000
QUALIFY place <= 10
