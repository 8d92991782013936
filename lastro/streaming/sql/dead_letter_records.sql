-- uses: decoded
SELECT topic, partition_no, record_offset, record_key, received_at, payload,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN payload_type IS NULL THEN 'malformed'
            WHEN payload_type <> 'OBJECT' THEN 'not_object'
            ELSE 'missing_id' END AS reason
FROM decoded
WHERE NOT accepted
