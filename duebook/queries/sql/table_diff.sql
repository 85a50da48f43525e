SELECT db_id, table_name,
       CASE WHEN NOT bool_or(in_old) THEN 'Added'
            WHEN NOT bool_or(in_new) THEN 'Removed'
            WHEN bool_or(differs AND name <> 'old_erp_id') THEN 'Modified'
            ELSE 'Unchanged' END AS status
FROM @catalog_pairs
WHERE kind = 'column' AND table_name IS NOT NULL
GROUP BY ALL
