WITH keys AS MATERIALIZED @parsed_keys
SELECT db_id, table_name, 'Column' AS change_type, column_name AS field_name, details, status
FROM @column_diff
UNION ALL
SELECT db_id, table_name, 'Foreign Key', name,
       concat(if(bridge, 'Many-to-Many Relationship', 'Many-to-One Relationship'),
              ' → References ' || target || '(' || target_columns || ')'),
       status
FROM @object_diff
JOIN keys USING (db_id, table_name, name)
JOIN (
    SELECT db_id, table_name, bool_or(key_count = 2) AS bridge
    FROM keys WHERE side IN ('old', 'new') GROUP BY ALL
) USING (db_id, table_name)
WHERE kind = 'foreign_key' AND side = if(status = 'Removed', 'old', 'new')
