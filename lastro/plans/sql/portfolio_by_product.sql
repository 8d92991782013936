SELECT (3 - grouping(codigo_produto) - grouping(codigo_produto_parceiro) - grouping(modalidade))::INTEGER
           AS depth,
       codigo_produto, codigo_produto_parceiro, modalidade, count(*) AS document_count,
       count(DISTINCT nullif(id_pagamento, '')) AS payments,
       round(coalesce(fsum(valor_original), 0), 2) + 0 AS total_original,
       round(coalesce(fsum(valor_total_cancelado), 0), 2) + 0 AS total_cancelado,
       round(coalesce(fsum(valor_total_negociado), 0), 2) + 0 AS total_negociado,
       round(coalesce(fsum(valor_disponivel), 0), 2) + 0 AS total_disponivel,
       avg(valor_disponivel) AS media_disponivel
FROM lifecycle_docs
GROUP BY ROLLUP (codigo_produto, codigo_produto_parceiro, modalidade)
HAVING count(*) > 0
