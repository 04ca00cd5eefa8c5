SELECT
  tconst,
  CASE WHEN lower(trim(directors, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(directors, ' '))
       ELSE 'Unknown' END AS directors,
  CASE WHEN lower(trim(writers, ' ')) NOT IN ('', 'none', '\n')
       THEN lower(trim(writers, ' '))
       ELSE 'Unknown' END AS writers
FROM title_crew
WHERE tconst IS NOT NULL
