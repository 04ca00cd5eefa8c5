SELECT
  dataset,
  column_name,
  (row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, item))::INTEGER
    AS place,
  item,
  count(*) AS occurrences
FROM (SELECT dataset, column_name, unnest(items) AS item FROM source_lists)
WHERE trim(item, ' ') <> ''
GROUP BY dataset, column_name, item
QUALIFY place <= 10
