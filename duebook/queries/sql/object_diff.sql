SELECT db_id, kind, table_name, name,
       CASE WHEN NOT in_old THEN 'Added' WHEN NOT in_new THEN 'Removed'
            ELSE 'Modified' END AS status,
       old_definition, new_definition
FROM @catalog_pairs
WHERE kind IN ('index', 'foreign_key', 'view', 'trigger') AND differs
   OR kind = 'sequence' AND in_old <> in_new
