-- uses: kept
SELECT id_pagamento, count(*) AS receivables, count(*) <= 6 AS within_limit,
       round(coalesce(fsum(valor_original), 0), 2) + 0 AS total_original,
       round(coalesce(fsum(balance), 0), 2) + 0 AS total_disponivel,
       min(data_vencimento) AS first_due, max(data_vencimento) AS last_due
FROM kept JOIN (SELECT id_recebivel, fsum(effect) AS balance FROM kept GROUP BY ALL) USING (id_recebivel)
WHERE tipo_evento = 'agendado' AND id_pagamento <> ''
GROUP BY id_pagamento
