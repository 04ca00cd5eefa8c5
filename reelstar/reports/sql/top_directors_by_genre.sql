SELECT
  genre_name,
  (row_number() OVER (
    PARTITION BY genre_name ORDER BY sum(round(rating * 1e7)) / count(*) DESC, count(*) DESC, nconst
  ))::INTEGER AS place,
  nconst,
  primary_name,
  count(*) AS rated_titles,
  avg(rating) AS mean_rating
FROM role_holders
JOIN genre_links USING (title_key)
JOIN titles_with_ratings USING (title_key)
WHERE credit_role = 'director' AND rating IS NOT NULL
GROUP BY genre_name, nconst, primary_name
HAVING count(*) >= 3
QUALIFY place <= 10
