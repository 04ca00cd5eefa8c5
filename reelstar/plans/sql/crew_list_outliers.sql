SELECT
  tconst,
  if(directors = 'Unknown', 0, len(string_split(directors, ',')))::INTEGER AS director_count,
  if(writers = 'Unknown', 0, len(string_split(writers, ',')))::INTEGER AS writer_count,
  director_count > 50 AS too_many_directors,
  writer_count > 100 AS too_many_writers
FROM silver_title_crew
WHERE too_many_directors OR too_many_writers
