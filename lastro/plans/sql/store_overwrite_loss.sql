-- uses: kept
SELECT id_recebivel, count(*) FILTER (lost AND tipo_evento = 'cancelado') AS lost_cancellations,
       count(*) FILTER (lost AND tipo_evento = 'negociado') AS lost_negotiations,
       round(coalesce(fsum(if(lost, amount, 0)), 0), 2) + 0 AS lost_amount,
       round(coalesce(fsum(effect), 0), 2) + 0 AS true_balance,
       round(coalesce(fsum(if(lost, 0, effect)), 0), 2) + 0 AS stored_balance
FROM (SELECT *, event_id < max(event_id) OVER (PARTITION BY id_recebivel, tipo_evento) AS lost FROM kept)
GROUP BY id_recebivel
HAVING bool_or(lost)
