-- uses: entries
WITH latest AS (
    SELECT id_recebivel, operation_date AS last_date, motivo AS last_motivo
    FROM entries
    WHERE tipo_evento = 'cancelado' AND operation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_recebivel ORDER BY operation_date DESC, entry_no DESC) = 1
)
SELECT id_recebivel, id_pagamento, valor_original, quantidade_cancelamentos, valor_total_cancelado,
       CASE WHEN valor_original > 0 THEN valor_total_cancelado / valor_original END AS cancelled_share,
       last_date, last_motivo
FROM lifecycle_docs LEFT JOIN latest USING (id_recebivel)
WHERE quantidade_cancelamentos > 0
