-- uses: stored_items
WITH folded AS (
    SELECT id_recebivel,
           CASE WHEN window_end >= 100000000000 THEN epoch_ms(window_end)
                WHEN window_end > 0 THEN epoch_ms(window_end * 1000) END AS folded_until
    FROM lifecycle_docs
)
SELECT id_recebivel, folded_until, count(*)::INTEGER AS newer_items, max(event_time) AS last_event_time,
       (epoch_us(last_event_time) - epoch_us(folded_until)) / 1e6 AS lag_seconds
FROM folded JOIN stored_items USING (id_recebivel)
WHERE event_time >= folded_until
GROUP BY id_recebivel, folded_until
