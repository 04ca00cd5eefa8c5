WITH codes AS (
  SELECT dimension, lower(member) AS code, min(member_key) AS member_key
  FROM gold_fixed_dimensions
  GROUP BY ALL
)
SELECT
  a.*,
  title_key,
  coalesce(r.member_key, -9999) AS region_key,
  coalesce(l.member_key, -9999) AS language_key
FROM silver_title_akas a
JOIN gold_dim_title ON tconst = title_id
LEFT JOIN codes r ON r.dimension = 'dim_region' AND r.code = lower(region_code)
LEFT JOIN codes l ON l.dimension = 'dim_language' AND l.code = lower(language_code)
