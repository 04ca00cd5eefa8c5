SELECT tconst, genres, trim(item, ' ') AS genre_name, (place - 1)::INTEGER AS genre_order
FROM silver_title_basics, unnest(string_split(genres, ',')) WITH ORDINALITY items(item, place)
WHERE trim(item, ' ') <> ''
