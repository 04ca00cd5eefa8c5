SELECT
  snapshot_at,
  tconst,
  TRY_CAST(regexp_extract(ordering, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    AS ordering,
  nconst,
  CASE WHEN lower(trim(category, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(category, ' '))
       ELSE 'Unknown' END AS category,
  CASE WHEN lower(trim(job, ' ')) NOT IN ('', 'none', '\n', 'null', 'n/a')
       THEN trim(job, ' ')
       ELSE 'Unknown' END AS job,
  CASE WHEN lower(trim(characters, ' ')) NOT IN ('', 'none', '\n')
       THEN regexp_replace(regexp_replace(trim(characters, ' '), '^\["', ''), '"\]$', '')
       ELSE 'Unknown' END AS characters,
  received_at, file_id, line_no
FROM (
  SELECT
    snapshot_at, received_at, file_id, line_no,
    cells[1] AS tconst,
    cells[2] AS ordering,
    cells[3] AS nconst,
    cells[4] AS category,
    cells[5] AS job,
    cells[6] AS characters
  FROM classified_lines
  WHERE status = 'accepted' AND source_file = 'title.principals.tsv'
    AND snapshot_at > TIMESTAMP '2024-01-01'
)
