-- uses: sent_items, stored_items, last_windows
WITH items AS (
    SELECT *, coalesce(nullif(id_cancelamento, ''), nullif(id_negociacao, ''), nullif(event_ts, ''), '') AS item_key
    FROM (SELECT * FROM sent_items UNION ALL BY NAME SELECT * FROM stored_items)
    QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento, item_key ORDER BY arrival DESC NULLS LAST) = 1
), schedulings AS (
    SELECT * FROM items WHERE tipo_evento = 'agendado'
    QUALIFY row_number() OVER (PARTITION BY id_recebivel ORDER BY arrival DESC NULLS LAST) = 1
), operations AS (
    SELECT *, tipo_evento = 'cancelado' AS cancels,
           (row_number() OVER (PARTITION BY id_recebivel ORDER BY tipo_evento, item_key) + 999) // 1000 AS page_no
    FROM items WHERE tipo_evento IN ('cancelado', 'negociado')
), pages AS (
    SELECT id_recebivel, page_no,
           list(struct_pack(id_cancelamento, data_cancelamento, valor_cancelado, motivo) ORDER BY item_key)
               FILTER (cancels) AS cancelamentos,
           list(struct_pack(id_negociacao, data_negociacao, valor_negociado) ORDER BY item_key)
               FILTER (NOT cancels) AS negociacoes
    FROM operations GROUP BY id_recebivel, page_no
), totals AS (
    SELECT id_recebivel, count(*) FILTER (cancels) AS cancellations, count(*) FILTER (NOT cancels) AS negotiations,
           coalesce(sum(amount::DECIMAL(30, 12)) FILTER (cancels), 0) AS cancelled,
           coalesce(sum(amount::DECIMAL(30, 12)) FILTER (NOT cancels), 0) AS negotiated
    FROM last_windows LEFT JOIN operations USING (id_recebivel) GROUP BY id_recebivel
)
SELECT id_recebivel, coalesce(page_no, 1)::INTEGER AS page_no, coalesce(id_pagamento, '') AS id_pagamento,
       coalesce(codigo_produto, 0) AS codigo_produto, coalesce(codigo_produto_parceiro, 0) AS codigo_produto_parceiro,
       coalesce(modalidade, 0) AS modalidade, coalesce(valor_original, 0) AS valor_original,
       coalesce(data_vencimento, '') AS data_vencimento,
       coalesce(cancelamentos, []) AS cancelamentos, coalesce(negociacoes, []) AS negociacoes,
       round(coalesce(valor_original, 0)::DECIMAL(30, 12) - cancelled - negotiated, 2)::DOUBLE AS valor_disponivel,
       round(cancelled, 2)::DOUBLE AS valor_total_cancelado, round(negotiated, 2)::DOUBLE AS valor_total_negociado,
       events AS quantidade_eventos, cancellations::INTEGER AS quantidade_cancelamentos,
       negotiations::INTEGER AS quantidade_negociacoes, coalesce(event_ts, '') AS event_ts,
       window_start, window_start + 15 AS window_end
FROM last_windows JOIN totals USING (id_recebivel)
LEFT JOIN schedulings USING (id_recebivel) LEFT JOIN pages USING (id_recebivel)
