-- uses: requests
WITH served AS (
    SELECT *, sum(asked) OVER (PARTITION BY id_recebivel ORDER BY request_id) AS so_far,
           least(opening, so_far) - least(opening, so_far - asked) AS granted
    FROM requests
    WHERE well_formed AND opening IS NOT NULL
)
SELECT id_recebivel, opening::DOUBLE AS opening,
       sum(if(tipo_evento = 'cancelado', granted, 0))::DOUBLE AS granted_cancelado,
       sum(if(tipo_evento = 'negociado', granted, 0))::DOUBLE AS granted_negociado,
       (opening - sum(granted))::DOUBLE AS closing, count(*) AS requests, count(*) FILTER (granted = 0) AS refused
FROM served
GROUP BY id_recebivel, served.opening
