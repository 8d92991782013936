-- Topic records with their JSON type, null if invalid, and their number in order of arrival.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE WHEN json_valid(payload) THEN json_type(payload) END AS payload_type,
       row_number() OVER (ORDER BY received_at, topic, partition_no, record_offset) AS arrival
FROM topic_records
