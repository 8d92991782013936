-- uses: entries
SELECT id_recebivel, entry_no, operation_id AS id_cancelamento, amount AS valor_cancelado,
       list(DISTINCT word ORDER BY word) AS terms, count(*)::INTEGER AS hits
FROM (SELECT *, unnest(regexp_extract_all(lower(nfc_normalize(motivo)), '[\p{L}\p{Nd}]+')) AS word FROM entries)
WHERE word IN ('fraude', 'duplicidade', 'contestação')
GROUP BY id_recebivel, entry_no, operation_id, amount
