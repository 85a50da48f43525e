SELECT db_id, table_name, id, cells
FROM @mapped_records
WHERE NOT by_company OR company = '6'
