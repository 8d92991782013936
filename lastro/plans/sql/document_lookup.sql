SELECT r.id_recebivel, requests, d.id_recebivel IS NOT NULL AS found, nullif(id_pagamento, '') AS id_pagamento,
       nullif(data_vencimento, '') AS data_vencimento, valor_original,
       valor_disponivel::DECIMAL(38, 12)::DECIMAL(18, 2)::DOUBLE AS valor_disponivel, cancelamentos, negociacoes,
       CASE WHEN window_end >= 100000000000 THEN epoch_ms(window_end)
            WHEN window_end > 0 THEN epoch_ms(window_end * 1000) END AS window_end
FROM (SELECT id_recebivel, count(*) AS requests
      FROM lookup_requests WHERE id_recebivel IS NOT NULL GROUP BY id_recebivel) r
LEFT JOIN lifecycle_docs d ON d.id_recebivel = r.id_recebivel
