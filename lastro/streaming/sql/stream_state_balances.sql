-- uses: kept
SELECT id_recebivel, max(amount) FILTER (tipo_evento = 'agendado') AS valor_original,
       round(coalesce(fsum(effect), 0), 2) + 0 AS valor_disponivel,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0), 2) + 0 AS valor_total_cancelado,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0), 2) + 0 AS valor_total_negociado,
       (count(*) FILTER (tipo_evento = 'cancelado'))::INTEGER AS quantidade_cancelamentos,
       (count(*) FILTER (tipo_evento = 'negociado'))::INTEGER AS quantidade_negociacoes,
       max(event_id) AS last_event_id
FROM kept
GROUP BY id_recebivel
