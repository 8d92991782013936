-- Every operation with its place in event-time order and the balance after it.
-- uses: kept
SELECT o.id_recebivel, (row_number() OVER in_order)::INTEGER AS seq, o.event_id, o.tipo_evento, o.event_time,
       o.amount, round(coalesce(s.amount, 0) + sum(o.effect) OVER in_order, 2) + 0 AS balance_after,
       s.valor_original
FROM kept o LEFT JOIN kept s ON s.id_recebivel = o.id_recebivel AND s.tipo_evento = 'agendado'
WHERE o.tipo_evento <> 'agendado'
WINDOW in_order AS (PARTITION BY o.id_recebivel ORDER BY o.event_time NULLS LAST, o.event_id)
