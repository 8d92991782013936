-- Each accepted receivable's last 15-second arrival window, and its records there.
-- uses: decoded
SELECT id_recebivel, epoch_us(received_at) // 15000000 * 15 AS window_start, count(*)::INTEGER AS events
FROM decoded
WHERE accepted
GROUP BY id_recebivel, window_start
QUALIFY row_number() OVER (PARTITION BY id_recebivel ORDER BY window_start DESC) = 1
