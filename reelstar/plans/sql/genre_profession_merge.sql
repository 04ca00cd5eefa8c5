WITH first_links AS (
  SELECT
    'title.basics.tsv' AS source_file, tconst AS natural_key, genre_name AS member,
    genre_order, NULL::INTEGER AS is_primary
  FROM listed_genres WHERE genres <> 'Unknown'
  UNION ALL
  SELECT 'name.basics.tsv', nconst, profession, NULL, (place = 1)::INTEGER
  FROM listed_professions WHERE primary_profession <> 'Unknown'
),
links AS (
  SELECT * FROM first_links ANTI JOIN later_list_items USING (source_file, natural_key)
  UNION ALL
  SELECT DISTINCT
    source_file, natural_key, member,
    if(source_file = 'title.basics.tsv', place - 1, NULL)::INTEGER,
    if(source_file = 'name.basics.tsv', place = 1, NULL)::INTEGER
  FROM later_list_items
  WHERE is_latest AND listed <> 'Unknown' AND member <> ''
),
owners AS (
  SELECT
    'gold_bridge_title_genre' AS table_name, 'title.basics.tsv' AS source_file,
    tconst AS natural_key, title_key AS owner_key
  FROM current_titles
  UNION ALL
  SELECT 'gold_bridge_profession', 'name.basics.tsv', nconst, name_key FROM name_upsert
)
SELECT table_name, natural_key, owner_key, member, genre_order, is_primary
FROM links JOIN owners USING (source_file, natural_key)
