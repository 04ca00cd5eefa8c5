WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL
  SELECT true, item_id, text FROM benchmark
),
worded AS (
  SELECT
    is_item,
    id,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
  FROM texts
),
wanted AS (
  SELECT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
  FROM (
    SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start
    FROM worded
    WHERE is_item AND len(words) > 0
  )
),
offered AS (
  SELECT id AS doc_id, start, array_to_string(words[start:start + width - 1], ' ') AS phrase
  FROM (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start
    FROM worded, (SELECT DISTINCT width FROM wanted)
    WHERE NOT is_item
  )
),
hits AS (
  SELECT
    doc_id,
    count(DISTINCT place) AS n_hit,
    list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM offered JOIN wanted USING (phrase)
  )
  GROUP BY doc_id
)
SELECT
  id AS doc_id,
  len(words) AS n_words,
  coalesce(n_hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
