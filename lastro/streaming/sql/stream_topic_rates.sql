-- uses: decoded
SELECT topic, time_bucket(INTERVAL 15 SECOND, received_at) AS interval_start, count(*) AS records,
       count(*) / 15 AS records_per_second, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (NOT accepted) AS rejected, max(delay_ms) AS max_delay_ms,
       count(*) FILTER (delay_ms > 60000) AS late_records
FROM (SELECT *, CASE WHEN accepted THEN floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT END
                    AS delay_ms
      FROM decoded)
GROUP BY topic, interval_start
