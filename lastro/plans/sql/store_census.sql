-- uses: stored_items
SELECT tipo_evento, count(*) AS item_count, count(DISTINCT id_recebivel) AS receivables,
       count(*) FILTER (tipo_evento IN ('agendado', 'cancelado', 'negociado') AND amount IS NULL)
           AS missing_amounts,
       count(amount) - count(readable_amount) AS unreadable_amounts,
       round(coalesce(fsum(readable_amount), 0), 2) + 0 AS total_amount
FROM stored_items
GROUP BY ROLLUP (tipo_evento)
