-- uses: records, members
SELECT topic, partition_no, record_offset, member AS attribute,
       CASE WHEN json_type IN ('string', 'number', 'boolean') THEN json_type ELSE 'json' END AS kind,
       CASE WHEN kind = 'string' THEN text END AS string_value,
       CASE WHEN kind = 'number' THEN TRY_CAST(text AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'boolean' THEN text = 'true' END AS bool_value,
       CASE WHEN kind = 'json' THEN value::VARCHAR END AS json_value
FROM records JOIN members USING (arrival)
