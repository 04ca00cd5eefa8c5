SELECT
  row_number() OVER (ORDER BY first_seen, nconst) AS name_key,
  nconst, primary_name, birth_year, death_year,
  strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') AS modified_date
FROM (
  SELECT *, min(snapshot_at) OVER (PARTITION BY nconst) AS first_seen
  FROM (
    SELECT TIMESTAMP '2024-01-01' AS snapshot_at, * EXCLUDE (name_key) FROM gold_dim_name
    UNION ALL BY NAME
    SELECT * FROM later_name_rows
  )
  QUALIFY row_number() OVER (
    PARTITION BY nconst ORDER BY snapshot_at DESC, primary_name, birth_year, death_year
  ) = 1
)
