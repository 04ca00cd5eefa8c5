SELECT
  member AS language_code,
  description AS language_description,
  count(DISTINCT title_key) AS titles,
  titles / (SELECT nullif(count(*), 0) FROM gold_dim_title) AS coverage
FROM gold_fixed_dimensions
LEFT JOIN gold_bridge_akas ON language_key = member_key
WHERE dimension = 'dim_language' AND member_key <> -9999
GROUP BY member, description
