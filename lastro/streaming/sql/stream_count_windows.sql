-- uses: archive
SELECT codigo_cliente, window_no, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       round(coalesce(fsum(if(tipo_evento = 'agendado', amount, -amount)), 0), 2) + 0 AS net_amount,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span_seconds
FROM (SELECT *, (row_number() OVER (PARTITION BY codigo_cliente ORDER BY event_id) + 9) // 10 AS window_no
      FROM (SELECT DISTINCT * FROM archive WHERE codigo_cliente IS NOT NULL))
GROUP BY codigo_cliente, window_no
HAVING count(*) = 10
