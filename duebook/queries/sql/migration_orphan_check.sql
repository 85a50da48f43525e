WITH migrated AS MATERIALIZED @database_migrate,
pointers AS (
    SELECT db_id, table_name, id, cell.name AS column_name,
           json_extract(json_extract(rules, '$.many2one_mapping'), cell.name) ->> 'referenced_table'
               AS referenced_table,
           try_cast(cell.value AS BIGINT) AS missing_id
    FROM (SELECT db_id, table_name, id, unnest(cells) AS cell FROM migrated)
    JOIN @mapping_specs USING (table_name)
    WHERE list_contains(json_keys(rules, '$.many2one_mapping'), cell.name)
      AND regexp_full_match(cell.value, '-?[0-9]+')
)
SELECT p.*, o.id IS NOT NULL AS left_behind
FROM pointers p
ANTI JOIN migrated m
  ON m.db_id = p.db_id AND m.table_name = p.referenced_table AND m.id = p.missing_id
LEFT JOIN @records o
  ON o.side = 'old' AND o.db_id = p.db_id
 AND o.table_name = p.referenced_table AND o.id = p.missing_id
