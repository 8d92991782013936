-- The store after all records, the last winning per receivable and type.
-- uses: sent_items, stored_items
SELECT *, count(arrival) OVER same_key AS writes, count(*) OVER same_key AS versions
FROM (SELECT * FROM sent_items UNION ALL BY NAME SELECT * FROM stored_items)
WINDOW same_key AS (PARTITION BY id_recebivel, tipo_evento)
QUALIFY row_number() OVER (same_key ORDER BY arrival DESC NULLS LAST) = 1
