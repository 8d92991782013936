-- Distinct allocation requests and their receivable's opening balance, in whole cents.
SELECT r.*, r.valor_solicitado::VARCHAR::DECIMAL(28, 2) AS asked,
       CASE WHEN d.id_recebivel IS NOT NULL
            THEN greatest(coalesce(d.valor_disponivel, 0)::DECIMAL(38, 12)::DECIMAL(28, 2), 0) END AS opening,
       coalesce(r.tipo_evento IN ('cancelado', 'negociado') AND asked > 0, false) AS well_formed
FROM (SELECT DISTINCT * FROM allocation_requests) r
LEFT JOIN lifecycle_docs d ON d.id_recebivel = r.id_recebivel
