SELECT dataset, column_name, string_split(cell, ',') AS items
FROM source_cells
WHERE column_name IN ('primary_profession', 'known_for_titles', 'genres', 'directors', 'writers')
