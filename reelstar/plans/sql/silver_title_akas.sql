SELECT
  title_id,
  TRY_CAST(regexp_extract(ordering, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    AS ordering,
  CASE WHEN lower(trim(title, ' ')) NOT IN ('', 'none', '\n')
       THEN array_to_string(
           [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(title, ' '), ' ')], ' ')
       ELSE 'Unknown' END AS title,
  CASE WHEN lower(trim(region_code, ' ')) NOT IN ('', 'none', '\n')
       THEN upper(trim(region_code, ' '))
       ELSE 'Unknown' END AS region_code,
  CASE WHEN lower(trim(language_code, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(language_code, ' '))
       ELSE 'Unknown' END AS language_code,
  CASE WHEN lower(trim(aka_types, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(aka_types, ' '))
       ELSE 'Unknown' END AS aka_types,
  CASE WHEN lower(trim(attributes, ' ')) NOT IN ('', 'none', '\n')
       THEN trim(attributes, ' ')
       ELSE 'Unknown' END AS attributes,
  coalesce(TRY_CAST(regexp_extract(is_original_title, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), 0)
    AS is_original_title
FROM title_akas
WHERE title_id IS NOT NULL
