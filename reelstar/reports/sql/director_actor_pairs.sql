SELECT
  d.nconst AS director_nconst,
  a.nconst AS actor_nconst,
  count(*) AS shared_titles,
  avg(rating) AS mean_rating,
  min(nullif(release_year, -9999)) AS first_year,
  max(nullif(release_year, -9999)) AS last_year
FROM role_holders d
JOIN role_holders a USING (title_key)
JOIN titles_with_ratings USING (title_key)
WHERE d.credit_role = 'director' AND a.credit_role = 'actor' AND d.nconst <> a.nconst
GROUP BY ALL
HAVING count(*) >= 3
