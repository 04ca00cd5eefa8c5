SELECT
  source_file,
  snapshot_at,
  count(DISTINCT file_id) AS file_count,
  count(*) AS line_count,
  count(*) FILTER (status = 'header') AS header_lines,
  count(*) FILTER (status = 'accepted') AS accepted_lines,
  count(*) FILTER (status NOT IN ('header', 'accepted')) AS quarantined_lines
FROM classified_lines
GROUP BY ALL
