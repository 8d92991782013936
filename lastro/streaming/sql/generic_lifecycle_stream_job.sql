-- uses: decoded, members
WITH strings AS (
    SELECT arrival, map(list(member), list(text)) AS texts FROM members WHERE json_type = 'string' GROUP BY arrival
), events AS (
    SELECT arrival, received_at, texts['id_recebivel'] AS id_recebivel, texts['tipo_evento'] AS tipo_evento,
           texts['id_pagamento'] AS id_pagamento, texts['timestamp'] AS event_ts,
           codigo_produto, codigo_produto_parceiro, modalidade, valor_original, valor_cancelado, valor_negociado,
           texts['data_vencimento'] AS data_vencimento, texts['motivo'] AS motivo,
           texts['id_cancelamento'] AS id_cancelamento, texts['data_cancelamento'] AS data_cancelamento,
           texts['id_negociacao'] AS id_negociacao, texts['data_negociacao'] AS data_negociacao
    FROM decoded JOIN strings USING (arrival)
    WHERE texts['id_recebivel'] <> '' AND texts['tipo_evento'] <> ''
), items AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento ORDER BY arrival DESC) = 1
), windows AS (
    SELECT id_recebivel, epoch_us(received_at) // 15000000 * 15000 AS window_start, count(*)::INTEGER AS events
    FROM events
    GROUP BY id_recebivel, window_start
    QUALIFY row_number() OVER (PARTITION BY id_recebivel ORDER BY window_start DESC) = 1
)
SELECT w.id_recebivel, s.id_pagamento, s.codigo_produto, s.codigo_produto_parceiro, s.modalidade,
       s.valor_original, s.data_vencimento,
       if(c.tipo_evento IS NULL, [],
          [struct_pack(c.id_cancelamento, c.data_cancelamento, c.valor_cancelado, c.motivo)]) AS cancelamentos,
       if(n.tipo_evento IS NULL, [],
          [struct_pack(n.id_negociacao, n.data_negociacao, n.valor_negociado)]) AS negociacoes,
       round(coalesce(s.valor_original, 0) - coalesce(c.valor_cancelado, 0)
             - coalesce(n.valor_negociado, 0), 2) + 0 AS valor_disponivel,
       coalesce(c.valor_cancelado, 0) AS valor_total_cancelado,
       coalesce(n.valor_negociado, 0) AS valor_total_negociado, w.events AS quantidade_eventos,
       len(cancelamentos)::INTEGER AS quantidade_cancelamentos,
       len(negociacoes)::INTEGER AS quantidade_negociacoes,
       s.event_ts, window_start, window_start + 15000 AS window_end
FROM windows w
LEFT JOIN items s ON s.id_recebivel = w.id_recebivel AND s.tipo_evento = 'agendado'
LEFT JOIN items c ON c.id_recebivel = w.id_recebivel AND c.tipo_evento = 'cancelado'
LEFT JOIN items n ON n.id_recebivel = w.id_recebivel AND n.tipo_evento = 'negociado'
