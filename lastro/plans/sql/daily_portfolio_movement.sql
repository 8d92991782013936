-- uses: kept
SELECT codigo_produto, event_time::DATE AS event_date, count(*) AS event_count,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'agendado'), 0), 2) + 0 AS scheduled,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0), 2) + 0 AS cancelled,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0), 2) + 0 AS negotiated,
       round(sum(fsum(effect)) OVER (PARTITION BY codigo_produto ORDER BY event_date), 2) + 0 AS closing_balance
FROM kept
WHERE event_time IS NOT NULL
GROUP BY codigo_produto, event_date
