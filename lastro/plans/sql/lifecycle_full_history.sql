-- uses: kept
WITH counts AS (
    SELECT id_recebivel, count(DISTINCT event_id)::INTEGER AS events
    FROM receivable_events WHERE id_recebivel IS NOT NULL GROUP BY id_recebivel
), cancelled AS (
    SELECT id_recebivel, fsum(amount) AS total,
           list(struct_pack(id_cancelamento, data_cancelamento, valor_cancelado, motivo) ORDER BY event_id) AS list
    FROM kept WHERE tipo_evento = 'cancelado' GROUP BY id_recebivel
), negotiated AS (
    SELECT id_recebivel, fsum(amount) AS total,
           list(struct_pack(id_negociacao, data_negociacao, valor_negociado) ORDER BY event_id) AS list
    FROM kept WHERE tipo_evento = 'negociado' GROUP BY id_recebivel
)
SELECT id_recebivel, id_pagamento, codigo_produto, codigo_produto_parceiro, modalidade, valor_original,
       data_vencimento, coalesce(c.list, []) AS cancelamentos, coalesce(n.list, []) AS negociacoes,
       round(coalesce(valor_original, 0) - coalesce(c.total, 0) - coalesce(n.total, 0), 2) + 0
           AS valor_disponivel,
       round(coalesce(c.total, 0), 2) + 0 AS valor_total_cancelado,
       round(coalesce(n.total, 0), 2) + 0 AS valor_total_negociado,
       events AS quantidade_eventos, len(cancelamentos)::INTEGER AS quantidade_cancelamentos,
       len(negociacoes)::INTEGER AS quantidade_negociacoes
FROM counts
LEFT JOIN (SELECT * FROM kept WHERE tipo_evento = 'agendado') USING (id_recebivel)
LEFT JOIN cancelled c USING (id_recebivel)
LEFT JOIN negotiated n USING (id_recebivel)
