-- uses: archive
WITH known AS (
    SELECT *
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM archive)
    JOIN archive ON received_at < month_start + INTERVAL 1 MONTH
    WHERE id_recebivel IS NOT NULL AND tipo_evento IN ('agendado', 'cancelado', 'negociado')
    QUALIFY row_number() OVER (PARTITION BY month_start, id_recebivel, tipo_evento, operation_id
                               ORDER BY event_id DESC) = 1
)
SELECT month_start, id_recebivel, max(amount) FILTER (tipo_evento = 'agendado') AS valor_original,
       round(coalesce(fsum(if(tipo_evento = 'agendado', amount, -amount)), 0), 2) + 0 AS valor_disponivel,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0), 2) + 0 AS valor_total_cancelado,
       round(coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0), 2) + 0 AS valor_total_negociado
FROM known
GROUP BY month_start, id_recebivel
