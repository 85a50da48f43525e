SELECT db_id, table_name, name AS column_name,
       CASE WHEN NOT in_old THEN 'Added' WHEN NOT in_new THEN 'Removed'
            ELSE 'Changed' END AS status,
       CASE WHEN NOT in_old THEN 'Type: ' || new_definition
            WHEN NOT in_new THEN 'Type: ' || old_definition
            ELSE 'Changed from ' || old_definition || ' to ' || new_definition END AS details
FROM @catalog_pairs
SEMI JOIN (FROM @table_diff WHERE status = 'Modified') USING (db_id, table_name)
WHERE kind = 'column' AND differs AND name <> 'old_erp_id'
