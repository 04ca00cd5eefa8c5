SELECT
  nconst,
  primary_name,
  count(*)::INTEGER AS profession_count,
  string_agg(profession, ',' ORDER BY profession) AS professions
FROM person_professions
GROUP BY ALL
HAVING count(*) > 1
