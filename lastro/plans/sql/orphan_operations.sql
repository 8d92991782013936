-- uses: archive
SELECT DISTINCT o.event_id, id_recebivel, tipo_evento, amount,
       if(s.event_id IS NULL, 'never_scheduled', 'arrived_early') AS status,
       (epoch_us(s.received_at) - epoch_us(o.received_at)) / 1e6 AS wait_seconds
FROM archive o
LEFT JOIN (SELECT id_recebivel, min(event_id) AS event_id, arg_min(received_at, event_id) AS received_at
           FROM archive WHERE tipo_evento = 'agendado' GROUP BY id_recebivel) s USING (id_recebivel)
WHERE id_recebivel IS NOT NULL AND tipo_evento IN ('cancelado', 'negociado')
  AND (s.event_id IS NULL OR o.event_id < s.event_id)
