WITH columns AS (FROM @catalog_pairs WHERE kind = 'column' AND name <> 'old_erp_id'),
keys AS (FROM @parsed_keys WHERE side = 'new' AND target IS NOT NULL AND key_count <> 2),
key_columns AS (
    FROM (SELECT db_id, table_name, unnest(local_columns) AS name FROM keys)
    WHERE name <> 'old_erp_id'
),
integer_keys AS (
    FROM key_columns
    SEMI JOIN (FROM columns WHERE lower(new_definition) IN ('integer', 'bigint', 'smallint'))
        USING (db_id, table_name, name)
),
entries AS (
    SELECT db_id, table_name, name,
           CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                WHEN differs THEN 'changed' ELSE 'unchanged' END AS section
    FROM columns
    UNION SELECT db_id, table_name, name, 'default' FROM columns
          WHERE NOT in_old AND is_nullable = 'NO'
    UNION SELECT *, 'many2one' FROM integer_keys
    UNION SELECT *, 'normal' FROM (
        (SELECT db_id, table_name, name FROM columns WHERE in_old AND in_new UNION FROM key_columns)
        EXCEPT FROM integer_keys
    )
    UNION SELECT db_id, table_name, target || '_to_' || table_name, 'one2many' FROM keys
    UNION SELECT db_id, bridge_table, table_a || '_to_' || table_b, 'many2many'
          FROM @relationship_graph
)
SELECT db_id, table_name,
       coalesce(list(name ORDER BY name) FILTER (section = 'unchanged'), []) AS unchanged_fields,
       coalesce(list(name ORDER BY name) FILTER (section = 'changed'), []) AS changed_fields,
       coalesce(list(name ORDER BY name) FILTER (section = 'added'), []) AS added_fields,
       coalesce(list(name ORDER BY name) FILTER (section = 'removed'), []) AS removed_fields,
       coalesce(list(name ORDER BY name) FILTER (section = 'default'), []) AS default_fields,
       coalesce(list(name ORDER BY name) FILTER (section = 'normal'), []) AS normal_mapping,
       coalesce(list(name ORDER BY name) FILTER (section = 'many2one'), []) AS many2one_mapping,
       coalesce(list(name ORDER BY name) FILTER (section = 'one2many'), []) AS one2many_mapping,
       coalesce(list(name ORDER BY name) FILTER (section = 'many2many'), []) AS many2many_mapping
FROM @table_diff
LEFT JOIN entries USING (db_id, table_name)
WHERE status IN ('Modified', 'Unchanged')
GROUP BY ALL
