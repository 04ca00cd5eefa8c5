SELECT
  tconst,
  category,
  count(*) AS credits,
  count(DISTINCT name_key) AS people,
  count(DISTINCT job) FILTER (job <> 'Unknown') AS job_count,
  string_agg(DISTINCT job, '|' ORDER BY job) FILTER (job <> 'Unknown') AS jobs
FROM gold_dim_principals
JOIN gold_dim_title USING (title_key)
GROUP BY ALL
