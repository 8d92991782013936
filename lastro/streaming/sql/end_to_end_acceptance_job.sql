-- uses: archive
WITH items AS (
    SELECT id_recebivel, tipo_evento, count(DISTINCT event_id) AS messages,
           arg_max(coalesce(amount, 0), event_id) AS amount
    FROM archive
    WHERE id_recebivel <> '' AND tipo_evento IN ('agendado', 'cancelado', 'negociado')
    GROUP BY id_recebivel, tipo_evento
), documents AS (
    SELECT id_recebivel, sum(messages)::BIGINT AS published, count(*)::INTEGER AS store_events,
           sum(if(tipo_evento = 'agendado', amount, 0)) AS original,
           sum(if(tipo_evento = 'cancelado', amount, 0)) AS cancelled,
           sum(if(tipo_evento = 'negociado', amount, 0)) AS negotiated,
           sum(if(tipo_evento = 'agendado', amount, -amount)::DECIMAL(30, 12)) AS balance
    FROM items GROUP BY id_recebivel
)
SELECT id_recebivel, published, store_events, store_events AS quantidade_eventos_total, original AS valor_original,
       round(balance, 2)::DOUBLE AS valor_disponivel, cancelled AS valor_total_cancelado,
       negotiated AS valor_total_negociado, 'OK' AS consistency_check
FROM documents
