SELECT DISTINCT s.event_id AS scheduled_event_id, c.event_id AS cancel_event_id, id_recebivel, s.codigo_cliente,
       s.valor_original, c.valor_cancelado,
       (epoch_us(c.event_time) - epoch_us(s.event_time)) / 1e6 AS seconds_after
FROM receivable_events s JOIN receivable_events c USING (id_recebivel)
WHERE s.tipo_evento = 'agendado' AND c.tipo_evento = 'cancelado' AND seconds_after BETWEEN 0 AND 300
