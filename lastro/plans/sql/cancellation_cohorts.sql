-- uses: archive
WITH starts AS (
    SELECT id_recebivel, min(event_time) AS started, date_trunc('week', started)::DATE AS cohort_week,
           unnest([1, 24, 168, 720]) AS horizon_hours
    FROM archive
    WHERE tipo_evento = 'agendado' AND id_recebivel IS NOT NULL AND event_time IS NOT NULL
    GROUP BY id_recebivel
)
SELECT cohort_week, horizon_hours, count(DISTINCT s.id_recebivel) AS receivables,
       count(DISTINCT a.id_recebivel) FILTER (tipo_evento = 'cancelado') AS cancelled,
       count(DISTINCT a.id_recebivel) FILTER (tipo_evento = 'negociado') AS negotiated,
       cohort_week + to_hours(168 + horizon_hours) <= (SELECT max(received_at) FROM archive) AS complete
FROM starts s
LEFT JOIN archive a ON a.id_recebivel = s.id_recebivel AND a.event_time <= started + to_hours(horizon_hours)
GROUP BY cohort_week, horizon_hours
