WITH records AS MATERIALIZED @records,
owners AS (
    SELECT m.db_id, m.side, replace(m.doc ->> 'model', '.', '_') AS table_name,
           min(d.doc ->> 'module') AS module
    FROM records m
    JOIN records d ON d.db_id = m.db_id AND d.side = m.side
                  AND json_extract(d.doc, '$.res_id')::VARCHAR = m.id::VARCHAR
    WHERE m.table_name = 'ir_model' AND d.table_name = 'ir_model_data'
      AND (d.doc ->> 'model') = 'ir.model'
    GROUP BY ALL
)
SELECT db_id, side, table_name, coalesce(module, 'unknown') AS module,
       count(DISTINCT name) FILTER (kind = 'column') AS column_count,
       count(DISTINCT name) FILTER (kind = 'index') AS index_count,
       count(DISTINCT name) FILTER (kind = 'foreign_key') AS foreign_key_count,
       count(DISTINCT name) FILTER (kind = 'trigger') AS trigger_count
FROM db_dumps
LEFT JOIN owners USING (db_id, side, table_name)
WHERE table_name IS NOT NULL
GROUP BY ALL
HAVING column_count > 0
