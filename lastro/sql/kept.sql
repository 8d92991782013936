-- Each receivable's last scheduling and the last version of each of its operations.
-- uses: archive
SELECT *, coalesce(CASE tipo_evento WHEN 'agendado' THEN amount ELSE -amount END, 0) AS effect
FROM archive
WHERE id_recebivel IS NOT NULL AND tipo_evento IN ('agendado', 'cancelado', 'negociado')
QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento, operation_id ORDER BY event_id DESC) = 1
