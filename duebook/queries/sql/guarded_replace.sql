WITH ruled AS (
    SELECT db_id, table_name, id, column_name, doc ->> column_name AS old_value
    FROM @records
    JOIN (VALUES ('ir_act_window_view', 'view_mode'), ('ir_act_window', 'view_mode'),
                 ('ir_ui_view', 'type'), ('ir_ui_view', 'arch_db'), ('ir_ui_view', 'arch_prev')
    ) rules(table_name, column_name) USING (table_name)
    WHERE side = 'old'
)
SELECT db_id, table_name, id, column_name,
       CASE WHEN table_name = 'ir_act_window_view' THEN if(old_value = 'tree', 'list', old_value)
            WHEN column_name IN ('view_mode', 'type') THEN old_value.replace('tree', 'list')
            ELSE if(column_name = 'arch_db', old_value.replace('<tree', '<list'), old_value)
                 .replace('tree>', 'list>').replace('/tree', '/list')
       END AS new_value,
       new_value IS DISTINCT FROM old_value AS changed
FROM ruled
