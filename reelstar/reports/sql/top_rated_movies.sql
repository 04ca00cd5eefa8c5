SELECT
  (row_number() OVER (ORDER BY rating DESC, num_votes DESC, tconst, genre_name))::INTEGER AS place,
  tconst, primary_title, release_year, genre_name, average_rating, num_votes
FROM titles_with_ratings
JOIN genre_links USING (title_key)
WHERE title_type = 'movie' AND release_year = 2023 AND genre_order = 0
  AND rating IS NOT NULL AND num_votes >= 1000
QUALIFY place <= 10
