WITH keys AS (
    SELECT *, coalesce(array_to_string(local_columns, ', '), '') AS local_list
    FROM @parsed_keys
    WHERE side = 'new' AND target IS NOT NULL
)
SELECT db_id, 'Many-to-One' AS relationship_type, table_name AS table_a, local_list AS column_a,
       target AS table_b, target_columns AS column_b, NULL AS bridge_table
FROM keys
UNION ALL
SELECT db_id, 'One-to-Many', target, 'N/A', table_name, local_list, NULL
FROM keys
WHERE key_count <> 2
UNION ALL
SELECT db_id, 'Many-to-Many', a.target, 'N/A', b.target, 'N/A', table_name
FROM keys a JOIN keys b USING (db_id, table_name)
WHERE a.key_count = 2 AND a.name < b.name
