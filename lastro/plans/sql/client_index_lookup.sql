-- uses: stored_items
SELECT id_recebivel, tipo_evento, codigo_cliente, id_pagamento, event_ts, amount,
       count(*) OVER (PARTITION BY codigo_cliente) AS client_items
FROM stored_items
WHERE codigo_cliente IN (SELECT codigo_cliente FROM lookup_requests)
