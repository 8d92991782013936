-- uses: entries
SELECT CASE WHEN length(motivo) <= 256 THEN motivo END AS motivo, count(*) AS cancellations,
       count(DISTINCT id_recebivel) AS receivables,
       round(coalesce(fsum(amount), 0), 2) + 0 AS total_cancelado,
       count(*) / sum(count(*)) OVER () AS share
FROM entries
WHERE tipo_evento = 'cancelado' AND present
GROUP BY 1
