SELECT
  code_kind,
  count(*) FILTER (member_key <> -9999) AS matched_rows,
  count(*) FILTER (member_key = -9999) AS unknown_rows,
  count(*) FILTER (member_key = -9999 AND code <> 'Unknown') AS unlisted_rows,
  ((unknown_rows * 2000 + count(*)) // (2 * count(*))) / 10 AS unknown_pct,
  unknown_pct < 50 AS healthy
FROM (
  SELECT 'region' AS code_kind, region_code AS code, region_key AS member_key FROM resolved_akas
  UNION ALL
  SELECT 'language', language_code, language_key FROM resolved_akas
)
GROUP BY code_kind
