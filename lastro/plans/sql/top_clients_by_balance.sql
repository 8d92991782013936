-- uses: kept
WITH clients AS (
    SELECT codigo_cliente, count(*) AS receivables, round(coalesce(fsum(balance), 0), 2) + 0 AS total_disponivel
    FROM kept JOIN (SELECT id_recebivel, fsum(effect) AS balance FROM kept GROUP BY ALL) USING (id_recebivel)
    WHERE tipo_evento = 'agendado' AND codigo_cliente IS NOT NULL
    GROUP BY codigo_cliente
)
SELECT (row_number() OVER (ORDER BY total_disponivel DESC, codigo_cliente))::INTEGER AS place, *,
       total_disponivel / nullif(sum(total_disponivel) OVER (), 0) AS share
FROM clients
QUALIFY place <= 100
