SELECT tconst, primary_title, code_kind, member AS code, description, count(*) AS aka_rows
FROM (
  SELECT title_key, 'region' AS code_kind, region_key AS code_key FROM gold_bridge_akas
  UNION ALL
  SELECT title_key, 'language', language_key FROM gold_bridge_akas
)
JOIN gold_dim_title USING (title_key)
JOIN gold_fixed_dimensions ON dimension = 'dim_' || code_kind AND member_key = code_key
WHERE code_key <> -9999
GROUP BY ALL
