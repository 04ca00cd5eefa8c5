-- Title and person of every credit, when all lookups use the merged titles and people.
WITH loaded AS (
  SELECT title_key, TRY_CAST(ordering AS INTEGER) AS ordering, name_key
  FROM silver_title_principals JOIN current_titles USING (tconst) JOIN name_upsert USING (nconst)
),
latest AS (
  SELECT title_key, ordering, first(name_key ORDER BY snapshot_at DESC, name_key) AS name_key
  FROM later_credit_rows JOIN current_titles USING (tconst) JOIN name_upsert USING (nconst)
  WHERE TRY_CAST(ordering AS INTEGER) IS NOT NULL
  GROUP BY ALL
)
SELECT title_key, coalesce(latest.name_key, loaded.name_key) AS name_key
FROM loaded FULL JOIN latest USING (title_key, ordering)
