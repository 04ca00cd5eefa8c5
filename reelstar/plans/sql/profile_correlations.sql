WITH pairs(dataset, column_a, column_b, a, b) AS (
  SELECT 'name_basics', 'birth_year', 'death_year', birth_year, death_year FROM name_basics
  UNION ALL
  SELECT
    'title_basics',
    unnest(['is_adult', 'is_adult', 'is_adult', 'start_year', 'start_year', 'end_year']),
    unnest(['start_year', 'end_year', 'runtime_minutes', 'end_year', 'runtime_minutes',
            'runtime_minutes']),
    unnest([is_adult, is_adult, is_adult, start_year, start_year, end_year]),
    unnest([start_year, end_year, runtime_minutes, end_year, runtime_minutes, runtime_minutes])
  FROM title_basics
  UNION ALL
  SELECT 'title_akas', 'ordering', 'is_original_title', ordering, is_original_title FROM title_akas
  UNION ALL
  SELECT 'title_episode', 'season_number', 'episode_number', season_number, episode_number
  FROM title_episode
  UNION ALL
  SELECT 'title_ratings', 'average_rating', 'num_votes', average_rating, num_votes
  FROM title_ratings
)
SELECT
  dataset,
  column_a,
  column_b,
  count(x + y) AS pair_count,
  nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM (
  SELECT
    *,
    TRY_CAST(regexp_extract(a, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS x,
    TRY_CAST(regexp_extract(b, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS y
  FROM pairs
)
GROUP BY ALL
