-- uses: sent_items, stored_items
SELECT id_recebivel, tipo_evento,
       coalesce(nullif(id_cancelamento, ''), nullif(id_negociacao, ''), nullif(event_ts, ''), '') AS item_key,
       if(count(arrival) > 0, 'topic', 'store') AS source, count(*) AS versions,
       first(amount ORDER BY arrival DESC NULLS LAST) AS amount
FROM (SELECT * FROM sent_items UNION ALL BY NAME SELECT * FROM stored_items)
GROUP BY id_recebivel, tipo_evento, item_key
