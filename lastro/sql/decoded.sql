-- Every record with the fields of the fixed event schema.
-- uses: records, members
WITH typed AS (
    SELECT arrival, member, text,
           CASE WHEN json_type = 'number' THEN TRY_CAST(text AS DOUBLE) END AS amount,
           CASE WHEN stored_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(text AS INTEGER) END AS code
    FROM members
), fields AS (
    SELECT arrival,
           max(text) FILTER (member = 'id_recebivel') AS id_recebivel,
           max(text) FILTER (member = 'id_pagamento') AS id_pagamento,
           max(text) FILTER (member = 'tipo_evento') AS tipo_evento,
           max(text) FILTER (member = 'timestamp') AS event_ts,
           max(code) FILTER (member = 'codigo_produto') AS codigo_produto,
           max(code) FILTER (member = 'codigo_produto_parceiro') AS codigo_produto_parceiro,
           max(code) FILTER (member = 'modalidade') AS modalidade,
           max(amount) FILTER (member = 'valor_original') AS valor_original,
           max(text) FILTER (member = 'data_vencimento') AS data_vencimento,
           max(text) FILTER (member = 'id_cancelamento') AS id_cancelamento,
           max(text) FILTER (member = 'data_cancelamento') AS data_cancelamento,
           max(amount) FILTER (member = 'valor_cancelado') AS valor_cancelado,
           max(text) FILTER (member = 'motivo') AS motivo,
           max(text) FILTER (member = 'id_negociacao') AS id_negociacao,
           max(text) FILTER (member = 'data_negociacao') AS data_negociacao,
           max(amount) FILTER (member = 'valor_negociado') AS valor_negociado,
           max(amount) FILTER (member = 'taxa_desconto') AS taxa_desconto
    FROM typed
    GROUP BY arrival
)
SELECT *, coalesce(id_recebivel <> '', false) AS accepted,
       CASE WHEN regexp_full_match(upper(event_ts),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(upper(event_ts) AS TIMESTAMPTZ))) END AS event_time
FROM records LEFT JOIN fields USING (arrival)
