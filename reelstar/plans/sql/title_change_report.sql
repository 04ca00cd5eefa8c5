SELECT
  snapshot_at,
  count(*) AS titles,
  count(*) FILTER (is_new) AS new_titles,
  count(*) FILTER (is_versioned) AS versioned_titles,
  count(*) FILTER (is_corrected) AS corrected_titles,
  count(*) FILTER (NOT (is_new OR is_versioned OR is_corrected)) AS unchanged_titles,
  count(*) FILTER (type_changed) AS type_changes,
  count(*) FILTER (adult_changed) AS adult_changes,
  count(*) FILTER (year_changed) AS year_changes,
  count(*) FILTER (runtime_changed) AS runtime_changes
FROM title_timeline
WHERE snapshot_at > TIMESTAMP '2024-01-01'
GROUP BY snapshot_at
