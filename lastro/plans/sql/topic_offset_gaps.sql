-- uses: records
SELECT topic, partition_no, lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing_count,
       lag(received_at) OVER in_order AS before_at, received_at AS after_at
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
