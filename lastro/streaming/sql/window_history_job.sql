-- uses: decoded, members
WITH windows AS (
    SELECT id_recebivel, epoch_us(event_time) // 300000000 * 300000 AS window_start,
           count(*) AS event_count, count(DISTINCT event_ts) AS items
    FROM decoded JOIN members USING (arrival)
    WHERE accepted AND member = 'id_recebivel' AND json_type = 'string' AND event_time IS NOT NULL
    GROUP BY id_recebivel, window_start
)
SELECT id_recebivel || '_' || (window_start + 300000) AS doc_id, id_recebivel, window_start,
       window_start + 300000 AS window_end, event_count,
       (sum(items) OVER (PARTITION BY id_recebivel ORDER BY window_start))::BIGINT AS history_count,
       event_count + history_count AS total_event_count
FROM windows
