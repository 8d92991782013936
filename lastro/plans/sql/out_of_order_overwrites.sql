SELECT id_recebivel, tipo_evento, max(event_id) AS arrival_event_id,
       last(event_id ORDER BY event_time, event_id) AS time_event_id,
       (epoch_us(max(event_time)) - epoch_us(arg_max(event_time, event_id))) / 1e6 AS seconds_behind,
       count(DISTINCT event_id) AS versions
FROM receivable_events
WHERE id_recebivel IS NOT NULL AND tipo_evento IS NOT NULL AND event_time IS NOT NULL
GROUP BY id_recebivel, tipo_evento
HAVING arrival_event_id <> time_event_id
