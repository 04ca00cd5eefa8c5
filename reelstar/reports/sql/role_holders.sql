-- Each director, writer and actor of each title once.
SELECT title_key, credit_role, nconst, primary_name
FROM (
  SELECT title_key, name_key, ['director', 'writer'][crew_key] AS credit_role
  FROM gold_bridge_title_crew
  UNION
  SELECT title_key, name_key, 'actor'
  FROM gold_dim_principals WHERE category IN ('actor', 'actress')
)
JOIN gold_dim_name USING (name_key)
