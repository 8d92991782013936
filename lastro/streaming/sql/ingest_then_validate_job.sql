-- uses: merged_items, last_windows
SELECT id_recebivel, events AS doc_events, count(*)::INTEGER AS store_events,
       (count(*) FILTER (tipo_evento = 'cancelado'))::INTEGER AS store_cancellations,
       (count(*) FILTER (tipo_evento = 'negociado'))::INTEGER AS store_negotiations,
       0 AS content_errors, if(events = count(*), 'OK', 'ERROR') AS consistency_check
FROM last_windows JOIN merged_items USING (id_recebivel)
GROUP BY id_recebivel, events
