SELECT
  table_name,
  lookup,
  count(*) AS checked_rows,
  count(*) FILTER (NOT is_found) AS orphan_rows,
  count(DISTINCT key_value) FILTER (NOT is_found) AS orphan_keys
FROM (
  SELECT
    *,
    if(lookup = 'person',
       key_value IN (SELECT nconst FROM gold_dim_name),
       key_value IN (SELECT tconst FROM gold_dim_title)) AS is_found
  FROM lookup_candidates UNPIVOT (key_value FOR lookup IN (title, series, person))
)
GROUP BY ALL
