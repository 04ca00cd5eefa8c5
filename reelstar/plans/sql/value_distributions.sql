SELECT subject, value_text, count(*) AS row_count
FROM (
  SELECT 'title_type' AS subject, title_type AS value_text FROM gold_dim_title
  UNION ALL SELECT 'category', category FROM gold_dim_principals
  UNION ALL SELECT 'is_primary', is_primary::VARCHAR FROM gold_bridge_profession
  UNION ALL SELECT 'crew_role', ['director', 'writer'][crew_key] FROM gold_bridge_title_crew
  UNION ALL SELECT 'ordering', ordering::VARCHAR FROM silver_title_akas
  UNION ALL SELECT 'is_original_title', is_original_title::VARCHAR FROM silver_title_akas
)
GROUP BY ALL
