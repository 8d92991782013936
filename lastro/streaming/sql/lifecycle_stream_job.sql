-- uses: merged_items, last_windows
SELECT w.id_recebivel, coalesce(s.id_pagamento, '') AS id_pagamento,
       coalesce(s.codigo_produto, 0) AS codigo_produto,
       coalesce(s.codigo_produto_parceiro, 0) AS codigo_produto_parceiro, coalesce(s.modalidade, 0) AS modalidade,
       coalesce(s.valor_original, 0) AS valor_original, coalesce(s.data_vencimento, '') AS data_vencimento,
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
       coalesce(s.event_ts, '') AS event_ts, window_start, window_start + 15 AS window_end
FROM last_windows w
LEFT JOIN merged_items s ON s.id_recebivel = w.id_recebivel AND s.tipo_evento = 'agendado'
LEFT JOIN merged_items c ON c.id_recebivel = w.id_recebivel AND c.tipo_evento = 'cancelado'
LEFT JOIN merged_items n ON n.id_recebivel = w.id_recebivel AND n.tipo_evento = 'negociado'
