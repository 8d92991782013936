-- uses: decoded
SELECT count(*) AS records, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (kind = 'agendado') AS agendado, count(*) FILTER (kind = 'cancelado') AS cancelado,
       count(*) FILTER (kind = 'negociado') AS negociado,
       records - rejected - agendado - cancelado - negociado AS other_events,
       round(coalesce(fsum(if(kind = 'agendado', valor_original, 0)), 0), 2) + 0 AS total_original,
       round(coalesce(fsum(if(kind = 'cancelado', valor_cancelado, 0)), 0), 2) + 0 AS total_cancelado,
       round(coalesce(fsum(if(kind = 'negociado', valor_negociado, 0)), 0), 2) + 0 AS total_negociado,
       max(received_at) AS last_received_at
FROM (SELECT *, CASE WHEN accepted THEN tipo_evento END AS kind FROM decoded)
