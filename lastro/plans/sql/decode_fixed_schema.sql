-- uses: decoded
SELECT topic, partition_no, record_offset, coalesce(payload_type = 'OBJECT', false) AS is_object,
       id_recebivel, id_pagamento, tipo_evento, event_ts, codigo_produto, codigo_produto_parceiro, modalidade,
       valor_original, data_vencimento, id_cancelamento, data_cancelamento, valor_cancelado, motivo,
       id_negociacao, data_negociacao, valor_negociado, event_time
FROM decoded
