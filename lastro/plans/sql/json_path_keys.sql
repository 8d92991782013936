-- uses: records, members
WITH found AS (
    SELECT arrival, member,
           CASE member WHEN 'origem' THEN value -> '$.canal' WHEN 'etiquetas' THEN value -> '$[0]'
                       ELSE value END AS value
    FROM members
), keys AS (
    SELECT arrival,
           max(value ->> '$') FILTER (member = 'id_recebivel') AS aggregation_id,
           max(value ->> '$') FILTER (member = 'tipo_evento') AS sort_key,
           max(value ->> '$') FILTER (member = 'origem') AS channel,
           max(value ->> '$') FILTER (member = 'etiquetas') AS first_tag
    FROM found
    WHERE json_type(value) NOT IN ('OBJECT', 'ARRAY')
    GROUP BY arrival
)
SELECT topic, partition_no, record_offset, aggregation_id, sort_key, channel, first_tag,
       coalesce(aggregation_id <> '' AND sort_key <> '', false) AS keyed
FROM records LEFT JOIN keys USING (arrival)
