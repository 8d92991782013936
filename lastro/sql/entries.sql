-- One row per entry of the documents' two lists.
SELECT id_recebivel, 'cancelado' AS tipo_evento, entry_no::INTEGER AS entry_no, id_pagamento, codigo_produto,
       entry.id_cancelamento AS operation_id, entry.data_cancelamento AS date_text,
       entry.valor_cancelado AS amount, entry.motivo AS motivo, entry IS NOT NULL AS present,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(date_text AS DATE) END AS operation_date
FROM (SELECT *, unnest(cancelamentos) AS entry, generate_subscripts(cancelamentos, 1) AS entry_no
      FROM lifecycle_docs)
UNION ALL
SELECT id_recebivel, 'negociado', entry_no::INTEGER, id_pagamento, codigo_produto,
       entry.id_negociacao, entry.data_negociacao AS date_text, entry.valor_negociado, NULL, entry IS NOT NULL,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(date_text AS DATE) END
FROM (SELECT *, unnest(negociacoes) AS entry, generate_subscripts(negociacoes, 1) AS entry_no
      FROM lifecycle_docs)
