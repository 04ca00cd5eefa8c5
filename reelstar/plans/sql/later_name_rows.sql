SELECT
  snapshot_at,
  nconst,
  CASE WHEN lower(trim(primary_name, ' ')) NOT IN ('', 'none', '\n')
       THEN array_to_string(
           [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(primary_name, ' '), ' ')], ' ')
       ELSE 'Unknown' END AS primary_name,
  coalesce(TRY_CAST(regexp_extract(birth_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS birth_year,
  coalesce(TRY_CAST(regexp_extract(death_year, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS death_year,
  received_at, file_id, line_no
FROM (
  SELECT
    snapshot_at, received_at, file_id, line_no,
    cells[1] AS nconst,
    cells[2] AS primary_name,
    cells[3] AS birth_year,
    cells[4] AS death_year
  FROM classified_lines
  WHERE status = 'accepted' AND source_file = 'name.basics.tsv'
    AND snapshot_at > TIMESTAMP '2024-01-01'
)
