-- The event store with typed numbers; readable_amount is null where amount is an unreadable 0.
WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [valor_original, valor_cancelado, valor_negociado]] AS amounts,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN TRY_CAST(x AS INTEGER) END
            FOR x IN [codigo_produto, codigo_produto_parceiro, modalidade]] AS codes
    FROM event_store
), typed AS (
    SELECT * REPLACE (
        codes[1] AS codigo_produto, codes[2] AS codigo_produto_parceiro, codes[3] AS modalidade,
        CASE WHEN valor_original IS NOT NULL THEN coalesce(amounts[1], 0) END AS valor_original,
        CASE WHEN valor_cancelado IS NOT NULL THEN coalesce(amounts[2], 0) END AS valor_cancelado,
        CASE WHEN valor_negociado IS NOT NULL THEN coalesce(amounts[3], 0) END AS valor_negociado)
    FROM parsed
)
SELECT * EXCLUDE (amounts, codes),
       CASE tipo_evento WHEN 'agendado' THEN valor_original WHEN 'cancelado' THEN valor_cancelado
                        WHEN 'negociado' THEN valor_negociado END AS amount,
       amounts[list_position(['agendado', 'cancelado', 'negociado'], tipo_evento)] AS readable_amount,
       CASE WHEN regexp_full_match(upper(event_ts),
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(upper(event_ts) AS TIMESTAMPTZ))) END AS event_time
FROM typed
