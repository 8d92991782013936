-- uses: archive
SELECT id_recebivel, arg_min(id_pagamento, place) AS id_pagamento,
       arg_min(codigo_produto, place) AS codigo_produto,
       arg_min(codigo_produto_parceiro, place) AS codigo_produto_parceiro,
       arg_min(modalidade, place) AS modalidade, arg_min(valor_original, place) AS valor_original,
       arg_min(data_vencimento, place) AS data_vencimento, arg_min(event_time, place) AS event_time,
       arg_min(event_id, place) AS first_event_id, count(DISTINCT event_id) AS schedulings,
       count(DISTINCT valor_original) > 1 AS conflicting
FROM (SELECT *, row_number() OVER (ORDER BY event_time NULLS LAST, event_id) AS place FROM archive)
WHERE id_recebivel IS NOT NULL AND tipo_evento = 'agendado'
GROUP BY id_recebivel
