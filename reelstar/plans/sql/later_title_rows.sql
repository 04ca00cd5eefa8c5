SELECT
  snapshot_at,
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
  coalesce(TRY_CAST(regexp_extract(release_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS release_year,
  coalesce(TRY_CAST(regexp_extract(end_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS end_year,
  coalesce(TRY_CAST(regexp_extract(runtime_minutes, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS runtime_minutes,
  received_at, file_id, line_no
FROM (
  SELECT
    snapshot_at, received_at, file_id, line_no,
    cells[1] AS tconst,
    cells[2] AS title_type,
    cells[3] AS primary_title,
    cells[4] AS original_title,
    cells[5] AS is_adult,
    cells[6] AS release_year,
    cells[7] AS end_year,
    cells[8] AS runtime_minutes
  FROM classified_lines
  WHERE status = 'accepted' AND source_file = 'title.basics.tsv'
    AND snapshot_at > TIMESTAMP '2024-01-01'
)
