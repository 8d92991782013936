SELECT id_recebivel, id_pagamento, valor_original, valor_disponivel, valor_total_cancelado, valor_total_negociado,
       round(coalesce(valor_total_cancelado, 0) + coalesce(valor_total_negociado, 0)
             - coalesce(valor_original, 0), 2) + 0 AS excess,
       CASE WHEN valor_disponivel > -0.005 THEN 'residue'
            WHEN coalesce(valor_original, 0) = 0 THEN 'no_base'
            WHEN excess > 0 THEN 'over_allocated'
            ELSE 'inconsistent' END AS cause
FROM lifecycle_docs
WHERE valor_disponivel < 0
