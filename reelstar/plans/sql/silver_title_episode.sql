SELECT
  tconst,
  parent_tconst,
  coalesce(TRY_CAST(regexp_extract(season_number, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS season_number,
  coalesce(TRY_CAST(regexp_extract(episode_number, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), -9999)
    AS episode_number
FROM title_episode
WHERE tconst IS NOT NULL AND parent_tconst IS NOT NULL
