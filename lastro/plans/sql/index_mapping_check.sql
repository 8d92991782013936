-- uses: entries
WITH dates AS (
    SELECT id_recebivel, 'data_vencimento' AS field, data_vencimento AS value FROM lifecycle_docs
    UNION ALL
    SELECT id_recebivel, if(tipo_evento = 'cancelado', 'data_cancelamento', 'data_negociacao'), date_text
    FROM entries
), bounds AS (
    SELECT id_recebivel, 'window_start' AS field, window_start AS value FROM lifecycle_docs
    UNION ALL
    SELECT id_recebivel, 'window_end', window_end FROM lifecycle_docs
), problems AS (
    SELECT id_recebivel, field, if(value = '', 'empty', 'bad_date') AS problem, value
    FROM dates
    WHERE value IS NOT NULL
      AND CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d')
               THEN TRY_CAST(value AS DATE) END IS NULL
    UNION ALL
    SELECT id_recebivel, field, if(value <= 0, 'unset', 'seconds'), value::VARCHAR
    FROM bounds
    WHERE value < 100000000000
)
SELECT id_recebivel, field, problem, count(*)::INTEGER AS occurrences, min(value) AS example
FROM problems
GROUP BY id_recebivel, field, problem
