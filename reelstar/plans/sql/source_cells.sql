-- One row per cell of the seven source tables, with the key of its row.
SELECT
  dataset,
  column_name,
  nullif(nullif(key1, ''), '\N') AS key1,
  nullif(nullif(key2, ''), '\N') AS key2,
  nullif(nullif(cell, ''), '\N') AS cell
FROM (
  SELECT 'name_basics' AS dataset, key1, key2, column_name, cell
  FROM (SELECT nconst AS key1, NULL AS key2, * FROM name_basics)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_basics' AS dataset, key1, key2, column_name, cell
  FROM (SELECT tconst AS key1, NULL AS key2, * FROM title_basics)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_akas' AS dataset, key1, key2, column_name, cell
  FROM (SELECT title_id AS key1, ordering AS key2, * FROM title_akas)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_crew' AS dataset, key1, key2, column_name, cell
  FROM (SELECT tconst AS key1, NULL AS key2, * FROM title_crew)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_episode' AS dataset, key1, key2, column_name, cell
  FROM (SELECT tconst AS key1, NULL AS key2, * FROM title_episode)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_principals' AS dataset, key1, key2, column_name, cell
  FROM (SELECT tconst AS key1, ordering AS key2, * FROM title_principals)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
  UNION ALL
  SELECT 'title_ratings' AS dataset, key1, key2, column_name, cell
  FROM (SELECT tconst AS key1, NULL AS key2, * FROM title_ratings)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (key1, key2))))
)
