-- uses: archive, stored_items
WITH items AS (
    SELECT *
    FROM (SELECT id_recebivel, coalesce(nullif(tipo_evento, ''), 'unknown') AS tipo_evento, amount, event_id
          FROM archive
          UNION ALL
          SELECT id_recebivel, tipo_evento, amount, NULL FROM stored_items)
    WHERE id_recebivel IN (SELECT id_recebivel FROM archive WHERE id_recebivel <> '')
    QUALIFY row_number() OVER (PARTITION BY id_recebivel, tipo_evento ORDER BY event_id DESC NULLS FIRST) = 1
), folded AS (
    SELECT id_recebivel, count(event_id)::INTEGER AS items_added, count(*)::INTEGER AS store_items,
           coalesce(fsum(amount) FILTER (tipo_evento = 'agendado'), 0) AS original,
           coalesce(fsum(amount) FILTER (tipo_evento = 'cancelado'), 0) AS cancelled,
           coalesce(fsum(amount) FILTER (tipo_evento = 'negociado'), 0) AS negotiated
    FROM items
    GROUP BY id_recebivel
)
SELECT id_recebivel, items_added, store_items, original AS valor_original,
       round(original - cancelled - negotiated, 2) + 0 AS valor_disponivel,
       cancelled AS valor_total_cancelado, negotiated AS valor_total_negociado,
       id_recebivel IN (SELECT id_recebivel FROM lifecycle_docs) AS had_document
FROM folded
