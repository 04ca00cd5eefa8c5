SELECT
  member AS region_code,
  description AS region_description,
  count(title_key) AS aka_rows,
  count(DISTINCT title_key) AS titles,
  count(DISTINCT nullif(akas_title, 'Unknown')) AS distinct_names
FROM gold_fixed_dimensions
LEFT JOIN gold_bridge_akas ON region_key = member_key
WHERE dimension = 'dim_region' AND member_key <> -9999
GROUP BY ALL
