-- uses: stored_items
WITH truth AS (
    SELECT id_recebivel,
           coalesce(fsum(amount) FILTER (tipo_evento = 'agendado'), 0) AS original,
           coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0) AS cancelled,
           coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0) AS negotiated,
           round(original - cancelled - negotiated, 2) + 0 AS balance,
           (count(*) FILTER (tipo_evento = 'cancelado'))::INTEGER AS cancellations,
           (count(*) FILTER (tipo_evento = 'negociado'))::INTEGER AS negotiations
    FROM stored_items
    GROUP BY id_recebivel
)
SELECT coalesce(t.id_recebivel, d.id_recebivel) AS id_recebivel,
       CASE WHEN d.id_recebivel IS NULL THEN 'insert'
            WHEN t.id_recebivel IS NULL THEN 'delete'
            WHEN round(abs(coalesce(d.valor_original, 0) - original), 9) > 0.01
              OR round(abs(coalesce(d.valor_disponivel, 0) - balance), 9) > 0.01
              OR round(abs(coalesce(d.valor_total_cancelado, 0) - cancelled), 9) > 0.01
              OR round(abs(coalesce(d.valor_total_negociado, 0) - negotiated), 9) > 0.01
              OR coalesce(d.quantidade_cancelamentos, 0) <> cancellations
              OR coalesce(len(d.cancelamentos), 0) <> cancellations
              OR coalesce(d.quantidade_negociacoes, 0) <> negotiations
              OR coalesce(len(d.negociacoes), 0) <> negotiations THEN 'replace' END AS action,
       original AS valor_original, balance AS valor_disponivel,
       cancelled AS valor_total_cancelado, negotiated AS valor_total_negociado,
       cancellations AS quantidade_cancelamentos, negotiations AS quantidade_negociacoes
FROM truth t FULL JOIN lifecycle_docs d ON d.id_recebivel = t.id_recebivel
WHERE action IS NOT NULL
