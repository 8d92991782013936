-- uses: kept
SELECT id_recebivel, page_no, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       coalesce(list(struct_pack(id_cancelamento, data_cancelamento, valor_cancelado, motivo) ORDER BY event_id)
                FILTER (tipo_evento = 'cancelado'), []) AS cancelamentos,
       coalesce(list(struct_pack(id_negociacao, data_negociacao, valor_negociado) ORDER BY event_id)
                FILTER (tipo_evento = 'negociado'), []) AS negociacoes
FROM (SELECT *, (row_number() OVER (PARTITION BY id_recebivel ORDER BY event_id) + 999) // 1000 AS page_no
      FROM kept WHERE tipo_evento <> 'agendado')
GROUP BY id_recebivel, page_no
