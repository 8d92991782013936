-- uses: merged_items
SELECT id_recebivel, tipo_evento,
       CASE WHEN writes = 0 THEN 'kept' WHEN versions > writes THEN 'replaced' ELSE 'inserted' END AS action,
       writes, id_pagamento, event_ts, codigo_produto, codigo_produto_parceiro, modalidade, valor_original,
       data_vencimento, id_cancelamento, data_cancelamento, valor_cancelado, motivo,
       id_negociacao, data_negociacao, valor_negociado
FROM merged_items
