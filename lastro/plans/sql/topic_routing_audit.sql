-- uses: decoded
SELECT topic, partition_no, count(*) AS records,
       count(*) FILTER (NOT accepted) AS unreadable,
       count(*) FILTER (accepted AND record_key IS NULL) AS key_missing,
       count(*) FILTER (accepted AND record_key <> id_recebivel) AS key_mismatch,
       count(*) FILTER (accepted AND tipo_evento IN ('agendado', 'cancelado', 'negociado')
                        AND topic <> 'recebiveis-' || tipo_evento || 's') AS wrong_topic,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM decoded
GROUP BY topic, partition_no
