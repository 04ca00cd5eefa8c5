SELECT
  nconst,
  CASE WHEN lower(trim(primary_name, ' ')) NOT IN ('', 'none', '\n')
       THEN array_to_string(
           [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(primary_name, ' '), ' ')], ' ')
       ELSE 'Unknown' END AS primary_name,
  coalesce(TRY_CAST(regexp_extract(birth_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS birth_year,
  coalesce(TRY_CAST(regexp_extract(death_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS death_year,
  CASE WHEN lower(trim(primary_profession, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(primary_profession, ' '))
       ELSE 'Unknown' END AS primary_profession,
  CASE WHEN lower(trim(known_for_titles, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(known_for_titles, ' '))
       ELSE 'Unknown' END AS known_for_titles
FROM name_basics
WHERE nconst IS NOT NULL
