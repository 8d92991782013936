SELECT id_recebivel, count(*) FILTER (normalised = 'agendado') AS agendado,
       count(*) FILTER (normalised = 'cancelado') AS cancelado,
       count(*) FILTER (normalised = 'negociado') AS negociado,
       count(*) - agendado - cancelado - negociado AS other_events, count(*) AS total_events,
       count(*) FILTER (normalised IN ('agendado', 'cancelado', 'negociado') AND normalised <> tipo_evento)
           AS respelled
FROM (SELECT DISTINCT *, lower(trim(tipo_evento, ' ')) AS normalised FROM receivable_events)
WHERE id_recebivel IS NOT NULL
GROUP BY id_recebivel
