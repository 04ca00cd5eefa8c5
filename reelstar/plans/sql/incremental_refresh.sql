WITH titled AS (
  SELECT 'dim_title' AS table_name, title_key FROM title_history_merge
  UNION ALL SELECT 'dim_principals', title_key FROM merged_credits
  UNION ALL SELECT 'bridge_title_crew', title_key FROM merged_crew
  UNION ALL SELECT 'fact_episodes', title_key FROM merged_episodes
  UNION ALL SELECT 'bridge_title_genre', owner_key
  FROM genre_profession_merge WHERE table_name = 'gold_bridge_title_genre'
  UNION ALL SELECT 'bridge_akas', title_key
  FROM silver_title_akas JOIN current_titles ON tconst = title_id
  UNION ALL SELECT 'fact_title_ratings', title_key
  FROM silver_title_ratings JOIN current_titles USING (tconst)
),
later_members AS (
  SELECT DISTINCT
    if(source_file = 'title.basics.tsv', 'dim_genre', 'dim_profession') AS dimension, member
  FROM later_list_items WHERE member <> ''
),
untitled AS (
  SELECT dimension AS table_name FROM gold_fixed_dimensions
  UNION ALL SELECT dimension
  FROM later_members ANTI JOIN gold_fixed_dimensions USING (dimension, member)
  UNION ALL SELECT 'dim_name' FROM name_upsert
  UNION ALL SELECT 'bridge_profession'
  FROM genre_profession_merge WHERE table_name = 'gold_bridge_profession'
),
merged AS (
  SELECT
    table_name,
    count(*) AS rows_after,
    count(*) FILTER (effective_date > '2024-01-01 00:00:00') AS later_version_rows
  FROM titled JOIN title_history_merge USING (title_key)
  GROUP BY ALL
  UNION ALL SELECT table_name, count(*), NULL FROM untitled GROUP BY table_name
)
SELECT 'gold_' || table_name AS table_name, rows_before, rows_after, later_version_rows
FROM (SELECT table_name, count(*) AS rows_before FROM star_keys GROUP BY ALL)
JOIN merged USING (table_name)
