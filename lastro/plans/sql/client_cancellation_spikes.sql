-- uses: archive
WITH latest AS (
    SELECT * FROM archive WHERE tipo_evento = 'cancelado'
    QUALIFY row_number() OVER (PARTITION BY id_recebivel, id_cancelamento ORDER BY event_id DESC) = 1
), daily AS (
    SELECT codigo_cliente, event_time::DATE AS event_date, count(*) AS cancellations,
           round(coalesce(fsum(amount), 0), 2) + 0 AS total_cancelado
    FROM latest
    WHERE codigo_cliente IS NOT NULL AND event_time IS NOT NULL
    GROUP BY codigo_cliente, event_date
), compared AS (
    SELECT codigo_cliente, event_date, cancellations,
           (SELECT coalesce(sum(cancellations), 0)::BIGINT FROM daily b
            WHERE b.codigo_cliente = d.codigo_cliente AND d.event_date - b.event_date BETWEEN 1 AND 28)
               AS previous_28_days,
           total_cancelado
    FROM daily d
)
SELECT * FROM compared
WHERE cancellations >= 5 AND 28 * cancellations > 3 * previous_28_days
  AND event_date - (SELECT min(received_at)::DATE FROM archive) >= 28
