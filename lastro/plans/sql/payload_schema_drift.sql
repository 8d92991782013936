-- uses: records, members
SELECT topic, member, json_type, count(*) AS records,
       count(*) / (SELECT count(*) FROM records o WHERE o.topic = r.topic AND payload_type = 'OBJECT') AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE WHEN member IN ('codigo_produto', 'codigo_produto_parceiro', 'modalidade',
                            'valor_original', 'valor_cancelado', 'valor_negociado')
            THEN if(json_type IN ('null', 'number'), 'ok', 'mistyped')
            WHEN member IN ('id_recebivel', 'id_pagamento', 'tipo_evento', 'timestamp', 'data_vencimento',
                            'id_cancelamento', 'data_cancelamento', 'motivo', 'id_negociacao', 'data_negociacao')
            THEN if(json_type IN ('null', 'string'), 'ok', 'mistyped')
            ELSE 'extra' END AS status
FROM records r JOIN members USING (arrival)
GROUP BY topic, member, json_type
