WITH converted AS (
    SELECT *, json_extract(rules, '$.convert_m2o_to_m2m') AS entries,
           unnest(json_keys(rules, '$.convert_m2o_to_m2m')) AS source_column
    FROM @company_records
)
SELECT db_id, table_name, source_column, id AS local_id,
       json_extract(entries, source_column) ->> 'relation_table' AS relation_table,
       json_extract(entries, source_column) ->> 'relation_local_key' AS local_key,
       json_extract(entries, source_column) ->> 'relation_target_key' AS target_key,
       try_cast(doc ->> source_column AS BIGINT) AS target_id
FROM converted
WHERE json_type(doc, source_column) IN ('BIGINT', 'UBIGINT')
