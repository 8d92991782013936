-- uses: records
SELECT topic, partition_no, record_offset, record_key, payload, received_at
FROM records
QUALIFY payload IS NULL OR row_number() OVER (PARTITION BY topic, payload ORDER BY arrival) = 1
