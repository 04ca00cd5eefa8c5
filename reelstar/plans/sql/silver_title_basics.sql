SELECT
  tconst,
  CASE WHEN lower(trim(title_type, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(title_type, ' '))
       ELSE 'Unknown' END AS title_type,
  CASE WHEN lower(trim(primary_title, ' ')) NOT IN ('', 'none', '\n')
       THEN array_to_string(
           [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(primary_title, ' '), ' ')], ' ')
       ELSE 'Unknown' END AS primary_title,
  CASE WHEN lower(trim(original_title, ' ')) NOT IN ('', 'none', '\n')
       THEN array_to_string(
           [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(original_title, ' '), ' ')], ' ')
       ELSE 'Unknown' END AS original_title,
  coalesce(TRY_CAST(regexp_extract(is_adult, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), 0)
    AS is_adult,
  coalesce(TRY_CAST(regexp_extract(start_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS start_year,
  coalesce(TRY_CAST(regexp_extract(end_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS end_year,
  coalesce(TRY_CAST(regexp_extract(runtime_minutes, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS runtime_minutes,
  CASE WHEN lower(trim(genres, ' ')) NOT IN ('', 'none', '\n')
       THEN trim(genres, ' ')
       ELSE 'Unknown' END AS genres
FROM title_basics
WHERE tconst IS NOT NULL
