SELECT nconst, primary_profession, trim(item, ' ') AS profession, place
FROM silver_name_basics,
  unnest(string_split(primary_profession, ',')) WITH ORDINALITY items(item, place)
WHERE trim(item, ' ') <> ''
