SELECT codigo_cliente, row_number() OVER (PARTITION BY codigo_cliente ORDER BY event_id) AS event_no, event_id,
       (count(*) OVER recent)::INTEGER AS window_size, avg(valor_cancelado) OVER recent AS mean_amount,
       list_reverse_sort(list(valor_cancelado) OVER recent)[1:3] AS top_amounts
FROM (SELECT DISTINCT * FROM receivable_events)
WHERE tipo_evento = 'cancelado' AND codigo_cliente IS NOT NULL AND valor_cancelado IS NOT NULL
WINDOW recent AS (PARTITION BY codigo_cliente ORDER BY event_id ROWS 19 PRECEDING)
QUALIFY event_no % 5 = 0
