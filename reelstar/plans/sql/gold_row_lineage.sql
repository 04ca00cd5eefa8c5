WITH traced AS (
  SELECT
    'gold_dim_title' AS table_name, title_key AS row_key, 'title.basics.tsv' AS source_file,
    snapshot_at, file_id, line_no, received_at
  FROM title_history_merge JOIN title_timeline USING (tconst)
  WHERE (is_new OR is_versioned OR is_corrected) AND snapshot_at < end_date::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY snapshot_at DESC) = 1
  UNION ALL
  SELECT 'gold_dim_name', name_key, 'name.basics.tsv', snapshot_at, file_id, line_no, received_at
  FROM name_upsert LEFT JOIN later_name_rows l USING (nconst)
  QUALIFY row_number() OVER (
    PARTITION BY name_key
    ORDER BY
      snapshot_at DESC, l.primary_name, l.birth_year, l.death_year, received_at, file_id, line_no
  ) = 1
  UNION ALL
  SELECT
    'gold_dim_principals', principal_key, 'title.principals.tsv',
    snapshot_at, file_id, line_no, received_at
  FROM credit_upsert
  LEFT JOIN (
    SELECT *
    FROM later_credit_rows JOIN gold_dim_title USING (tconst) JOIN gold_dim_name USING (nconst)
  ) l USING (title_key, ordering)
  QUALIFY row_number() OVER (
    PARTITION BY principal_key
    ORDER BY
      snapshot_at DESC, l.name_key, l.category, l.job,
      if(l.characters = '\N', 'Unknown',
         regexp_replace(regexp_replace(l.characters, '^\["', ''), '"\]$', '')),
      received_at, file_id, line_no
  ) = 1
)
SELECT * REPLACE (coalesce(snapshot_at, TIMESTAMP '2024-01-01') AS snapshot_at) FROM traced
