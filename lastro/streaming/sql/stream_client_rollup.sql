-- uses: archive
SELECT codigo_cliente, time_bucket(INTERVAL 5 MINUTE, event_time) AS janela_tempo, count(*) AS total_recebiveis,
       round(coalesce(fsum(valor_original), 0), 2) + 0 AS soma_valores, avg(valor_original) AS media_valor
FROM archive
WHERE tipo_evento = 'agendado' AND codigo_cliente IS NOT NULL AND event_time IS NOT NULL
GROUP BY codigo_cliente, janela_tempo
