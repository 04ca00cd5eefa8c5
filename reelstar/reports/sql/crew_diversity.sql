SELECT
  tconst,
  primary_title,
  count(*) AS credits,
  count(DISTINCT name_key) AS people,
  count(DISTINCT nullif(category, 'Unknown')) AS categories
FROM gold_dim_principals
JOIN gold_dim_title USING (title_key)
GROUP BY ALL
