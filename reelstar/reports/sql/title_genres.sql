SELECT
  tconst,
  primary_title,
  string_agg(genre_name, ',' ORDER BY genre_order, genre_name) AS genre_list,
  count(genre_name)::INTEGER AS genre_count
FROM gold_dim_title
LEFT JOIN genre_links USING (title_key)
GROUP BY ALL
