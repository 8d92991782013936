WITH sums AS (
    SELECT *, coalesce(valor_original, 0) AS original, coalesce(valor_disponivel, 0) AS balance,
           coalesce(valor_total_cancelado, 0) AS cancelled, coalesce(valor_total_negociado, 0) AS negotiated,
           coalesce(list_sum([e.valor_cancelado FOR e IN cancelamentos]), 0) AS listed_cancelled,
           coalesce(list_sum([e.valor_negociado FOR e IN negociacoes]), 0) AS listed_negotiated
    FROM lifecycle_docs
)
SELECT id_recebivel,
       [problem FOR problem IN [
           CASE WHEN round(abs(balance - original + cancelled + negotiated), 9) > 0.01 THEN 'balance' END,
           CASE WHEN round(abs(cancelled - listed_cancelled), 9) > 0.01 THEN 'cancel_sum' END,
           CASE WHEN round(abs(negotiated - listed_negotiated), 9) > 0.01 THEN 'negotiation_sum' END,
           CASE WHEN coalesce(quantidade_cancelamentos, 0) <> coalesce(len(cancelamentos), 0)
                THEN 'cancel_length' END,
           CASE WHEN coalesce(quantidade_negociacoes, 0) <> coalesce(len(negociacoes), 0)
                THEN 'negotiation_length' END
       ] IF problem IS NOT NULL] AS problems,
       valor_disponivel AS stated_balance,
       round(original - listed_cancelled - listed_negotiated, 2) + 0 AS listed_balance
FROM sums
WHERE len(problems) > 0
