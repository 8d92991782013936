-- uses: stored_items
SELECT id_recebivel, tipo_evento, tipo_evento IS NOT NULL AS found, id_pagamento, event_ts, codigo_produto,
       codigo_produto_parceiro, modalidade, valor_original, valor_cancelado, valor_negociado,
       (count(tipo_evento) OVER (PARTITION BY id_recebivel))::INTEGER AS history_count
FROM (SELECT DISTINCT id_recebivel FROM lookup_requests WHERE id_recebivel IS NOT NULL)
LEFT JOIN stored_items USING (id_recebivel)
