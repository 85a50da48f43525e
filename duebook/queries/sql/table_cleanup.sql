SELECT db_id, table_name, id,
       list_sort([
           {'name': if(table_name = 'employee_category_rel' AND k = 'emp_id', 'employee_id', k),
            'value': doc ->> k}
           FOR k IN json_keys(doc) IF k <> 'old_erp_id'
       ]) AS cells
FROM @records
WHERE side = 'old'
  AND (table_name <> 'res_lang' OR (doc ->> 'name') IS DISTINCT FROM 'Serbian (Cyrillic) / српски')
