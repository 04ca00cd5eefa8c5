SELECT row_number() OVER (ORDER BY nconst) AS name_key, *
FROM (
  SELECT DISTINCT ON (nconst) nconst, primary_name, birth_year, death_year
  FROM silver_name_basics
  ORDER BY ALL
)
