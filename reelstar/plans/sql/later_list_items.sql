-- The genres and professions on later lines, empty items included, and whether each line belongs
-- to the latest snapshot that holds its title or person.
WITH lists AS (
  SELECT
    source_file,
    cells[1] AS natural_key,
    snapshot_at = max(snapshot_at) OVER (PARTITION BY source_file, cells[1]) AS is_latest,
    trim(if(source_file = 'title.basics.tsv', cells[9], lower(cells[5])), ' ') AS written,
    if(lower(written) NOT IN ('', 'none', '\n'), written, 'Unknown') AS listed
  FROM classified_lines
  WHERE status = 'accepted' AND source_file <> 'title.principals.tsv'
    AND snapshot_at > TIMESTAMP '2024-01-01'
)
SELECT source_file, natural_key, is_latest, listed, trim(item, ' ') AS member, place
FROM lists, unnest(string_split(listed, ',')) WITH ORDINALITY items(item, place)
