SELECT
  dimension,
  row_number() OVER (PARTITION BY dimension ORDER BY member) AS member_key,
  member,
  description
FROM (
  SELECT 'dim_genre' AS dimension, genre_name AS member, NULL AS description FROM listed_genres
  UNION SELECT 'dim_profession', profession, NULL FROM listed_professions
  UNION SELECT 'dim_crew', unnest(['director', 'writer']), NULL
  UNION SELECT 'dim_region', region_code, region_description
  FROM ref_region_codes WHERE is_historical = '0'
  UNION SELECT 'dim_language', language_code, language_description FROM ref_language_codes
)
WHERE trim(member, ' ') <> ''
UNION ALL
SELECT unnest(['dim_region', 'dim_language']), -9999, 'Unknown', 'Unknown'
