WITH unsafe AS (
    SELECT DISTINCT db_id, table_name, true AS rejected
    FROM @catalog_pairs
    WHERE kind = 'column' AND name <> 'old_erp_id' AND NOT in_old AND is_nullable = 'NO'
      AND coalesce(new_definition, '') NOT IN ('text', 'character varying')
)
SELECT db_id, table_name, id, if(rejected, 'rejected', 'migrated') AS status,
       if(rejected, NULL, list_sort([
           {'name': k, 'value': if(list_contains(default_fields, k), '', doc ->> k)}
           FOR k IN list_distinct(list_concat(normal_mapping, many2one_mapping, default_fields))
           IF k <> 'id'
       ])) AS cells
FROM @records
JOIN @migration_mapping USING (db_id, table_name)
LEFT JOIN unsafe USING (db_id, table_name)
WHERE side = 'old' AND table_name IN ('res_company', 'res_partner', 'res_users', 'account_account')
