SELECT
  file_id,
  line_no,
  source_file,
  status,
  len(cells)::INTEGER AS field_count,
  if(status = 'accepted', cells[1], NULL) AS record_key,
  if(status = 'accepted', len(cells) - list_count(cells), NULL)::INTEGER AS null_fields
FROM classified_lines
