-- uses: archive
SELECT id_recebivel, time_bucket(INTERVAL 15 SECOND, event_time) AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end, count(*) AS event_count,
       list(struct_pack(event_id, tipo_evento, event_time, valor_original, valor_cancelado, valor_negociado)
            ORDER BY event_time, event_id) AS window_events
FROM (SELECT DISTINCT * FROM archive)
WHERE id_recebivel IS NOT NULL AND event_time IS NOT NULL
GROUP BY id_recebivel, window_start
