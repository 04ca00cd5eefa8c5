WITH periods AS (
  SELECT
    row_number() OVER (ORDER BY snapshot_at, tconst) AS title_key,
    tconst,
    snapshot_at AS opened_at,
    lead(snapshot_at) OVER (PARTITION BY tconst ORDER BY snapshot_at) AS closed_at
  FROM title_timeline
  WHERE is_new OR is_versioned
)
SELECT
  title_key, p.tconst, title_type, primary_title, original_title, is_adult,
  release_year, end_year, runtime_minutes,
  strftime(opened_at, '%Y-%m-%d %H:%M:%S') AS effective_date,
  coalesce(strftime(closed_at, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS end_date,
  strftime(coalesce(closed_at, snapshot_at), '%Y-%m-%d %H:%M:%S') AS modified_date,
  closed_at IS NULL AS is_current
FROM periods p
JOIN title_timeline t ON t.tconst = p.tconst
WHERE (is_new OR is_versioned OR is_corrected) AND (closed_at IS NULL OR snapshot_at < closed_at)
QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY snapshot_at DESC) = 1
