-- The last value of each top-level member of each payload that is a JSON object.
-- uses: records
SELECT r.arrival, m.key AS member, m.type AS stored_type, m.value, m.value ->> '$' AS text,
       CASE WHEN m.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string'
            ELSE lower(m.type) END AS json_type
FROM records r, json_each(CASE WHEN r.payload_type = 'OBJECT' THEN r.payload END) m
QUALIFY row_number() OVER (PARTITION BY r.arrival, m.key ORDER BY m.id DESC) = 1
