-- uses: stored_items
SELECT id_recebivel, count(*)::INTEGER AS store_events, list(tipo_evento ORDER BY tipo_evento) AS event_types,
       max(event_time) AS last_event_time
FROM stored_items
WHERE id_recebivel NOT IN (SELECT id_recebivel FROM lifecycle_docs)
GROUP BY id_recebivel
