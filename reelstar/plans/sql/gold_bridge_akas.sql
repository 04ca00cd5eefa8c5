SELECT
  row_number() OVER (
    ORDER BY title_key, region_key, language_key, ordering NULLS FIRST, title, is_original_title
  ) AS title_akas_key,
  title_key,
  region_key,
  language_key,
  title AS akas_title,
  is_original_title
FROM resolved_akas
