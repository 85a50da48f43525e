WITH destination AS (
    SELECT db_id, table_name, id,
           list_sort([{'name': k, 'value': doc ->> k} FOR k IN json_keys(doc)]) AS cells
    FROM @records
    SEMI JOIN @mapping_specs USING (table_name)
    WHERE side = 'new'
)
SELECT db_id, table_name, id,
       CASE WHEN d.cells IS NULL THEN 'inserted'
            WHEN i.cells IS NULL THEN 'kept'
            ELSE 'replaced' END AS action,
       coalesce(i.cells, d.cells) AS cells
FROM destination d
FULL JOIN @migrate_rows i USING (db_id, table_name, id)
