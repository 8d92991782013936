-- uses: decoded, members
WITH own AS (
    SELECT *, list_position(['agendado', 'cancelado', 'negociado'], tipo_evento) AS type_no,
           [valor_original, valor_cancelado, valor_negociado][type_no] AS amount,
           [data_vencimento, data_cancelamento, data_negociacao][type_no] AS date_text,
           ['id_pagamento', 'id_cancelamento', 'id_negociacao'][type_no] AS member,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(date_text AS DATE) END AS own_date
    FROM decoded
    WHERE accepted
)
SELECT topic, partition_no, record_offset, id_recebivel, tipo_evento,
       [problem FOR problem IN [
           CASE WHEN type_no IS NULL THEN 'bad_type' END,
           CASE WHEN event_time IS NULL THEN 'bad_timestamp' END,
           CASE WHEN type_no > 0 AND coalesce(amount, 0) <= 0 THEN 'bad_amount' END,
           CASE WHEN type_no > 0 AND own_date IS NULL THEN 'bad_date' END,
           CASE WHEN type_no > 0 AND (json_type = 'string' AND text <> '') IS NOT TRUE
                THEN 'missing_reference' END
       ] IF problem IS NOT NULL] AS problems
FROM own LEFT JOIN members USING (arrival, member)
WHERE len(problems) > 0
