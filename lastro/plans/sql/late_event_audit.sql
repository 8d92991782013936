-- uses: archive
WITH lags AS (
    SELECT received_at::DATE AS arrival_date,
           max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
           CASE WHEN event_time IS NOT NULL
                THEN greatest(coalesce(epoch_us(newest) - epoch_us(event_time), 0), 0) / 1e6 END AS lag
    FROM (SELECT DISTINCT * FROM archive)
)
SELECT arrival_date, count(*) AS event_count, count(*) - count(lag) AS untimed,
       count(*) FILTER (lag > 0) AS out_of_order, count(*) FILTER (lag > 60) AS late_1_minute,
       count(*) FILTER (lag > 600) AS late_10_minutes, max(lag) AS max_lag_seconds
FROM lags
GROUP BY arrival_date
