SELECT
  coalesce(dataset, 'TOTAL') AS dataset,
  sum(row_count)::BIGINT AS row_count,
  sum(column_count)::INTEGER AS column_count
FROM (
  SELECT dataset, max(total_rows) AS row_count, count(*) AS column_count
  FROM source_profile
  GROUP BY dataset
)
GROUP BY ROLLUP (dataset)
