WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
    WHERE size > 0
), doc_words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT doc, place, size, array_to_string(ahead[1:size], ' ') AS passage
          FROM (SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
                FROM doc_words)
          JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead))
    JOIN windows USING (size, passage)
), per_doc AS (
    SELECT doc, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, per_doc.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN per_doc ON docs.doc = per_doc.doc
