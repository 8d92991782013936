-- Accepted records as store items.
-- uses: decoded
SELECT id_recebivel, coalesce(nullif(tipo_evento, ''), 'unknown') AS tipo_evento,
       nullif(id_pagamento, '') AS id_pagamento, nullif(event_ts, '') AS event_ts,
       codigo_produto, codigo_produto_parceiro, modalidade,
       valor_original, nullif(data_vencimento, '') AS data_vencimento,
       nullif(id_cancelamento, '') AS id_cancelamento, nullif(data_cancelamento, '') AS data_cancelamento,
       valor_cancelado, nullif(motivo, '') AS motivo,
       nullif(id_negociacao, '') AS id_negociacao, nullif(data_negociacao, '') AS data_negociacao,
       valor_negociado, taxa_desconto, arrival,
       CASE tipo_evento WHEN 'agendado' THEN valor_original WHEN 'cancelado' THEN valor_cancelado
                        WHEN 'negociado' THEN valor_negociado END AS amount
FROM decoded
WHERE accepted
