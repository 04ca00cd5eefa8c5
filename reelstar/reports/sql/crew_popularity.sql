SELECT
  crew_role,
  (row_number() OVER (PARTITION BY crew_role ORDER BY sum(num_votes) DESC, nconst))::INTEGER
    AS place,
  nconst,
  primary_name,
  count(*) AS voted_titles,
  sum(num_votes)::BIGINT AS total_votes
FROM (SELECT DISTINCT * FROM title_crew_listing)
JOIN titles_with_ratings USING (tconst)
WHERE num_votes IS NOT NULL
GROUP BY crew_role, nconst, primary_name
QUALIFY place <= 100
