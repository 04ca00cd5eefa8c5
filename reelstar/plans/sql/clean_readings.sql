SELECT
  tconst,
  TRY_CAST(regexp_extract(average_rating, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS FLOAT)
    AS average_rating,
  TRY_CAST(regexp_extract(num_votes, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    AS num_votes,
  recorded_at,
  received_at
FROM rating_readings
WHERE lower(trim(tconst, ' ')) NOT IN ('', 'none', '\n')
