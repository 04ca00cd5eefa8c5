SELECT trim(item, ' ') AS tconst, count(DISTINCT nconst) AS people
FROM silver_name_basics, unnest(string_split(known_for_titles, ',')) items(item)
WHERE known_for_titles <> 'Unknown'
  AND trim(item, ' ') <> ''
  AND trim(item, ' ') NOT IN (SELECT tconst FROM gold_dim_title)
GROUP BY ALL
