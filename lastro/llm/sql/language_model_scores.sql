-- The counts and the add-0.1 yardstick only; the sampled model's score is left out.
WITH tokens AS (
    SELECT doc, doc_id, held_out, unnest(words || ['']) AS token
    FROM (SELECT row_number() OVER () AS doc, doc_id,
                 regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x20\x09-\x0D]+') AS words,
                 -- CRC-32, bit by bit: each byte is followed by seven steps without input.
                 flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]) AS steps,
                 list_reduce(steps, lambda crc, step: xor(xor(crc, step) >> 1, (xor(crc, step) & 1) * 3988292384), 4294967295) AS crc,
                 coalesce(xor(crc, 4294967295) % 10 = 0, true) AS held_out
          FROM documents)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       fsum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, train_tokens
