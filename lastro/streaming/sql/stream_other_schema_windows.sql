SELECT id ->> '$' AS aggregation_id, epoch_us(ts) // 300000000 * 300000 AS window_start,
       window_start + 300000 AS window_end, count(*) AS event_count,
       list(event_id ORDER BY event_id) AS event_ids
FROM (SELECT *, CASE WHEN json_valid(props) THEN props -> '$.k' END AS id FROM events)
WHERE ts IS NOT NULL AND json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
GROUP BY aggregation_id, window_start
