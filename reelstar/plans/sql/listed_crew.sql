SELECT tconst, crew_key::BIGINT AS crew_key, trim(item, ' ') AS nconst
FROM (
  SELECT tconst, 1 AS crew_key, unnest(string_split(directors, ',')) AS item FROM silver_title_crew
  UNION ALL
  SELECT tconst, 2, unnest(string_split(writers, ',')) FROM silver_title_crew
)
WHERE trim(item, ' ') NOT IN ('', 'Unknown')
