-- uses: decoded
SELECT id_recebivel, time_bucket(INTERVAL 15 SECOND, received_at) AS window_start,
       window_start + INTERVAL 15 SECOND AS window_end, count(*) AS event_count,
       list(payload ORDER BY arrival) AS payloads
FROM decoded
WHERE accepted
GROUP BY id_recebivel, window_start
