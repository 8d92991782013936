-- uses: archive, stored_items, decoded
SELECT 'archive' AS source, id_recebivel, tipo_evento, event_time, operation_id, amount
FROM (SELECT DISTINCT * FROM archive) WHERE id_recebivel <> ''
UNION ALL
SELECT 'store', id_recebivel, tipo_evento, event_time,
       CASE tipo_evento WHEN 'cancelado' THEN id_cancelamento
                        WHEN 'negociado' THEN id_negociacao END,
       readable_amount
FROM stored_items WHERE id_recebivel <> ''
UNION ALL
SELECT 'topic', id_recebivel, tipo_evento, event_time,
       CASE tipo_evento WHEN 'cancelado' THEN id_cancelamento
                        WHEN 'negociado' THEN id_negociacao END,
       CASE tipo_evento WHEN 'agendado' THEN valor_original WHEN 'cancelado' THEN valor_cancelado
                        WHEN 'negociado' THEN valor_negociado END
FROM decoded WHERE accepted
