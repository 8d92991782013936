SELECT (row_number() OVER (ORDER BY written_at DESC NULLS LAST, id_recebivel))::INTEGER AS place,
       id_recebivel, id_pagamento, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado,
       quantidade_eventos, quantidade_cancelamentos, quantidade_negociacoes, ultima_atualizacao
FROM (SELECT *, CASE WHEN regexp_full_match(ultima_atualizacao, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                     THEN try_strptime(ultima_atualizacao, '%Y-%m-%dT%H:%M:%SZ') END AS written_at
      FROM lifecycle_docs)
QUALIFY place <= 10
