SELECT
  table_name,
  reason,
  CASE reason WHEN 'unknown_title' THEN title WHEN 'unknown_series' THEN series ELSE person END
    AS key_value,
  count(*) AS dropped_rows
FROM (
  SELECT
    *,
    CASE
      WHEN title NOT IN (SELECT tconst FROM gold_dim_title) THEN 'unknown_title'
      WHEN series NOT IN (SELECT tconst FROM gold_dim_title) THEN 'unknown_series'
      WHEN person NOT IN (SELECT nconst FROM gold_dim_name) THEN 'unknown_person'
    END AS reason
  FROM lookup_candidates
)
WHERE reason IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'dim_title', 'duplicate_key', tconst, count(*) - 1
FROM silver_title_basics GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'dim_name', 'duplicate_key', nconst, count(*) - 1
FROM silver_name_basics GROUP BY nconst HAVING count(*) > 1
