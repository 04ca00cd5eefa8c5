WITH parsed AS (
  SELECT tconst, nconst, TRY_CAST(characters AS JSON) AS names
  FROM title_principals
  -- DuckDB would forgive a comma before the closing bracket; JSON does not.
  WHERE NOT regexp_matches(characters, ',\s*\]\s*$')
)
SELECT
  tconst, primary_title, nconst, primary_name,
  (place - 1)::INTEGER AS character_order,
  trim(item, ' ') AS character_name
FROM parsed
JOIN gold_dim_title USING (tconst)
JOIN gold_dim_name USING (nconst),
  unnest(json_extract_string(names, '$[*]')) WITH ORDINALITY items(item, place)
WHERE list_distinct(json_type(names, '$[*]')) = ['VARCHAR'] AND trim(item, ' ') <> ''
