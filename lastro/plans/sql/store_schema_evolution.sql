-- uses: merged_items
SELECT id_recebivel, if(writes > 0, 'topic', 'store') AS source, nullif(id_negociacao, '') AS id_negociacao,
       valor_negociado, taxa_desconto
FROM merged_items
WHERE tipo_evento = 'negociado'
