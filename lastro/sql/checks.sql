-- Every document beside its stored items, with the rules that it breaks.
-- uses: stored_items
WITH compared AS (
    SELECT d.id_recebivel, count(s.tipo_evento)::INTEGER AS store_events,
           (count(*) FILTER (s.tipo_evento = 'cancelado'))::INTEGER AS store_cancellations,
           (count(*) FILTER (s.tipo_evento = 'negociado'))::INTEGER AS store_negotiations,
           max(coalesce(s.amount, 0)) FILTER (s.tipo_evento = 'agendado') AS original,
           max(coalesce(s.amount, 0)) FILTER (s.tipo_evento = 'cancelado') AS cancelled,
           max(coalesce(s.amount, 0)) FILTER (s.tipo_evento = 'negociado') AS negotiated
    FROM lifecycle_docs d LEFT JOIN stored_items s USING (id_recebivel)
    GROUP BY d.id_recebivel
)
SELECT id_recebivel,
       CASE WHEN store_events = 0 THEN ['no_events'] ELSE [rule FOR rule IN [
           CASE WHEN quantidade_eventos IS DISTINCT FROM store_events THEN 'event_count' END,
           CASE WHEN quantidade_cancelamentos IS DISTINCT FROM store_cancellations THEN 'cancel_count' END,
           CASE WHEN quantidade_negociacoes IS DISTINCT FROM store_negotiations THEN 'negotiation_count' END,
           CASE WHEN original IS NOT NULL AND valor_original IS DISTINCT FROM original
                THEN 'original_value' END,
           CASE WHEN round(abs(coalesce(valor_total_cancelado, 0) - cancelled), 9) > 0.01 THEN 'cancel_total' END,
           CASE WHEN round(abs(coalesce(valor_total_negociado, 0) - negotiated), 9) > 0.01
                THEN 'negotiation_total' END,
           CASE WHEN coalesce(len(cancelamentos), 0) <> store_cancellations THEN 'cancel_list' END,
           CASE WHEN coalesce(len(negociacoes), 0) <> store_negotiations THEN 'negotiation_list' END
       ] IF rule IS NOT NULL] END AS errors,
       quantidade_eventos AS doc_events, store_events,
       quantidade_cancelamentos AS doc_cancellations, store_cancellations,
       quantidade_negociacoes AS doc_negotiations, store_negotiations
FROM lifecycle_docs JOIN compared USING (id_recebivel)
