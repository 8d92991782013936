-- uses: requests
WITH served AS (
    SELECT request_id,
           sum(asked) OVER (PARTITION BY id_recebivel ORDER BY requested_at, request_id) AS so_far,
           least(opening, so_far) - least(opening, so_far - asked) AS granted,
           opening - least(opening, so_far) AS remaining
    FROM requests
    WHERE well_formed AND opening IS NOT NULL
)
SELECT request_id, id_recebivel, tipo_evento,
       CASE WHEN NOT well_formed THEN 'invalid' WHEN opening IS NULL THEN 'unknown'
            WHEN granted = asked THEN 'full' WHEN granted = 0 THEN 'exhausted' ELSE 'partial' END AS status,
       coalesce(granted, 0)::DOUBLE AS granted, remaining::DOUBLE AS remaining
FROM requests LEFT JOIN served USING (request_id)
