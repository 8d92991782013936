-- uses: archive
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY codigo_cliente ORDER BY event_time)
                           + INTERVAL 5 MINUTE AS starts_anew
    FROM archive
    WHERE codigo_cliente IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY codigo_cliente ORDER BY event_time) AS session_no
    FROM marked
)
SELECT codigo_cliente, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS event_count, count(*) FILTER (tipo_evento = 'agendado') AS scheduled_count,
       count(*) FILTER (tipo_evento = 'cancelado') AS cancelled_count,
       count(*) FILTER (tipo_evento = 'negociado') AS negotiated_count
FROM numbered
GROUP BY codigo_cliente, session_no
