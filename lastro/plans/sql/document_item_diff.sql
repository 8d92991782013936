-- uses: entries, stored_items
WITH listed AS (
    SELECT id_recebivel, tipo_evento, operation_id, count(*) AS doc_entries,
           coalesce(sum(amount), 0) AS doc_amount
    FROM entries
    GROUP BY ALL
), held AS (
    SELECT id_recebivel, tipo_evento, coalesce(amount, 0) AS store_amount,
           CASE tipo_evento WHEN 'cancelado' THEN id_cancelamento
                            WHEN 'negociado' THEN id_negociacao END AS operation_id
    FROM stored_items
)
SELECT id_recebivel, tipo_evento, operation_id,
       CASE WHEN doc_amount IS NULL THEN 'only_in_store'
            WHEN store_amount IS NULL THEN 'only_in_document'
            WHEN doc_entries > 1 THEN 'repeated'
            WHEN round(abs(doc_amount - store_amount), 9) > 0.01 THEN 'amount' END AS difference,
       coalesce(doc_entries, 0)::INTEGER AS doc_entries, doc_amount, store_amount
FROM listed FULL JOIN held USING (id_recebivel, tipo_evento, operation_id)
WHERE operation_id IS NOT NULL AND difference IS NOT NULL
  AND id_recebivel IN (SELECT id_recebivel FROM lifecycle_docs INTERSECT SELECT id_recebivel FROM event_store)
