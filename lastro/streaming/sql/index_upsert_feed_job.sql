-- uses: sent_items, stored_items, records
WITH items AS (
    SELECT *, CASE tipo_evento WHEN 'agendado' THEN data_vencimento WHEN 'cancelado' THEN data_cancelamento
                               ELSE data_negociacao END AS stated_day,
           CASE WHEN regexp_full_match(stated_day, '\d{4}-\d\d-\d\d') AND TRY_CAST(stated_day AS DATE) >= DATE '0001-01-01'
                THEN stated_day END AS valid_day
    FROM (SELECT sent_items.*, epoch_us(received_at) // 15000000 * 15000 AS window_start
          FROM sent_items JOIN records USING (arrival)
          UNION ALL BY NAME SELECT *, -9223372036854775807 AS window_start FROM stored_items)
), latest AS (
    SELECT * FROM items
    QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento, window_start ORDER BY arrival DESC) = 1
), windows AS (
    SELECT id_recebivel, window_start, count(*)::INTEGER AS events FROM items WHERE arrival IS NOT NULL GROUP BY ALL
)
SELECT id_recebivel, window_start, window_start + 15000 AS window_end, s.id_pagamento, s.codigo_produto,
       s.codigo_produto_parceiro, s.modalidade, s.valor_original, s.valid_day AS data_vencimento,
       if(c.tipo_evento IS NULL, [],
          [struct_pack(c.id_cancelamento, data_cancelamento := c.valid_day, valor_cancelado := c.valor_cancelado,
                       motivo := c.motivo)]) AS cancelamentos,
       if(n.tipo_evento IS NULL, [],
          [struct_pack(n.id_negociacao, data_negociacao := n.valid_day,
                       valor_negociado := n.valor_negociado)]) AS negociacoes,
       round(coalesce(s.amount, 0)::DECIMAL(30, 12) - coalesce(c.amount, 0)::DECIMAL(30, 12)
             - coalesce(n.amount, 0)::DECIMAL(30, 12), 2)::DOUBLE AS valor_disponivel,
       coalesce(c.amount, 0) AS valor_total_cancelado, coalesce(n.amount, 0) AS valor_total_negociado,
       events AS quantidade_eventos, len(cancelamentos)::INTEGER AS quantidade_cancelamentos,
       len(negociacoes)::INTEGER AS quantidade_negociacoes
FROM windows
ASOF LEFT JOIN (FROM latest WHERE tipo_evento = 'agendado') s USING (id_recebivel, window_start)
ASOF LEFT JOIN (FROM latest WHERE tipo_evento = 'cancelado') c USING (id_recebivel, window_start)
ASOF LEFT JOIN (FROM latest WHERE tipo_evento = 'negociado') n USING (id_recebivel, window_start)
