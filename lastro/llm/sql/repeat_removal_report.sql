WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), doc_words AS (
    SELECT doc, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM doc_words
), judged AS (
    SELECT *, place + 19 <= n_words AND rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
), per_doc AS (
    SELECT doc, count(*) FILTER (removed) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN per_doc USING (doc)
