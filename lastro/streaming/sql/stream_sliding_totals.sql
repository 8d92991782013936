-- uses: archive
SELECT codigo_produto, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'agendado'), 0), 2) + 0 AS scheduled,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0), 2) + 0 AS cancelled,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0), 2) + 0 AS negotiated
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM archive)
WHERE event_time IS NOT NULL AND tipo_evento IN ('agendado', 'cancelado', 'negociado')
GROUP BY codigo_produto, window_start
