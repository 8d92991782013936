-- The plain counts only; the distances and the verdict that rests on them are left out.
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS filled,
           regexp_extract_all(filled, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(filled, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), doc_words AS (
    SELECT doc, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM doc_words
), judged AS (
    SELECT *, place + 4 <= n_words AND count(*) OVER (PARTITION BY doc, passage) > 1 AS repeats FROM windows
), per_doc AS (
    SELECT doc, count(*) FILTER (covered) AS repeated
    FROM (SELECT doc, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 4 PRECEDING) AS covered FROM judged)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(filled, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(filled, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN per_doc USING (doc)
