-- uses: decoded, sent_items, last_windows
SELECT (SELECT count(*) FROM decoded) AS records_read,
       (SELECT count(*) FROM decoded WHERE NOT accepted) AS records_rejected,
       count(DISTINCT id_recebivel) AS documents_created,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0), 2) + 0 AS total_cancelado,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0), 2) + 0 AS total_negociado,
       round(coalesce(fsum(if(tipo_evento = 'agendado', amount, -amount)), 0), 2) + 0 AS total_disponivel,
       count(DISTINCT id_pagamento) FILTER (tipo_evento = 'agendado') AS unique_payments,
       (SELECT avg(events) FROM last_windows) AS avg_events_per_document
FROM (SELECT * FROM sent_items
      QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento ORDER BY arrival DESC) = 1)
