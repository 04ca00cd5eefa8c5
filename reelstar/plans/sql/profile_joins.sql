WITH sides(left_table, right_table, left_key, right_key) AS (
  VALUES
    ('title_basics', 'title_ratings', 'tconst', 'tconst'),
    ('title_basics', 'title_episode', 'tconst', 'tconst'),
    ('title_basics', 'title_crew', 'tconst', 'tconst'),
    ('title_basics', 'title_principals', 'tconst', 'tconst'),
    ('title_basics', 'title_akas', 'tconst', 'title_id'),
    ('name_basics', 'title_principals', 'nconst', 'nconst')
),
lefts AS (
  SELECT left_table, right_table, cell, count(*) AS left_rows
  FROM sides JOIN source_cells ON dataset = left_table AND column_name = left_key
  WHERE cell IS NOT NULL
  GROUP BY ALL
),
rights AS (
  SELECT left_table, right_table, cell, count(*) AS right_rows
  FROM sides JOIN source_cells ON dataset = right_table AND column_name = right_key
  WHERE cell IS NOT NULL
  GROUP BY ALL
)
SELECT
  left_table,
  right_table,
  count(left_rows) AS left_keys,
  count(right_rows) AS right_keys,
  count(left_rows + right_rows) AS matched_keys,
  matched_keys * 100 / nullif(left_keys, 0) AS coverage_pct,
  sum(right_rows) / nullif(right_keys, 0) AS fan_out,
  max(right_rows) AS max_fan_out,
  sum(if(left_rows IS NULL, right_rows, 0))::BIGINT AS orphan_rows
FROM lefts FULL JOIN rights USING (left_table, right_table, cell)
GROUP BY left_table, right_table
