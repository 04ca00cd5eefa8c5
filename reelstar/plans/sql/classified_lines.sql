SELECT
  *,
  CASE
    WHEN source_file NOT IN ('title.basics.tsv', 'name.basics.tsv', 'title.principals.tsv')
      THEN 'unknown_source'
    WHEN line_no = 1 THEN 'header'
    WHEN len(cells) <> if(source_file = 'title.basics.tsv', 9, 6) THEN 'bad_field_count'
    WHEN cells[1] IS NULL THEN 'null_key'
    ELSE 'accepted'
  END AS status
FROM (
  SELECT *, [nullif(nullif(f, ''), '\N') FOR f IN string_split(line_text, chr(9))] AS cells
  FROM refresh_lines
)
