SELECT
  nconst AS pk_value,
  'bronze_name_basics' AS source_table,
  'null_primary_key_nconst' AS rejection_reason
FROM name_basics WHERE nconst IS NULL
UNION ALL
SELECT NULL, 'bronze_title_basics', 'null_primary_key_tconst' FROM title_basics WHERE tconst IS NULL
UNION ALL
SELECT NULL, 'bronze_title_crew', 'null_primary_key_tconst' FROM title_crew WHERE tconst IS NULL
UNION ALL
SELECT NULL, 'bronze_title_akas', 'null_primary_key_titleId' FROM title_akas WHERE title_id IS NULL
UNION ALL
SELECT coalesce(tconst, 'NULL_TCONST'), 'bronze_title_episode', 'null_tconst_or_parentTconst'
FROM title_episode WHERE tconst IS NULL OR parent_tconst IS NULL
UNION ALL
SELECT coalesce(tconst, 'NULL_TCONST'), 'bronze_title_principals', 'null_tconst_or_nconst'
FROM title_principals WHERE tconst IS NULL OR nconst IS NULL
UNION ALL
SELECT coalesce(tconst, 'NULL_TCONST'), 'bronze_title_ratings', 'null_or_empty_tconst'
FROM title_ratings WHERE tconst IS NULL OR lower(trim(tconst, ' ')) IN ('', 'none', '\n')
