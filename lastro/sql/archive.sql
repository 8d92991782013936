-- Archived rows, repeats included, with UTC clock times and the amount of their own type.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                  make_timestamp(epoch_us(event_time)) AS event_time),
       CASE tipo_evento WHEN 'agendado' THEN valor_original WHEN 'cancelado' THEN valor_cancelado
                        WHEN 'negociado' THEN valor_negociado END AS amount,
       CASE tipo_evento WHEN 'cancelado' THEN id_cancelamento
                        WHEN 'negociado' THEN id_negociacao END AS operation_id
FROM receivable_events
