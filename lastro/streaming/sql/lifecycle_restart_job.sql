-- uses: merged_items, last_windows
SELECT id_recebivel, count(*)::INTEGER AS store_items,
       round(coalesce(fsum(if(tipo_evento = 'agendado', amount, -amount)), 0), 2) + 0 AS valor_disponivel,
       window_start, events AS quantidade_eventos
FROM last_windows JOIN merged_items USING (id_recebivel)
GROUP BY id_recebivel, window_start, events
