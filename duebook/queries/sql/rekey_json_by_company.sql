SELECT a.db_id, a.account_id,
       list_sort(list_append(
           [{'name': k, 'value': doc ->> k} FOR k IN json_keys(doc)
            IF k NOT IN ('code', 'company_id')],
           {'name': 'code_store', 'value': a.code_store}
       )) AS cells
FROM @account_company_upgrade a
JOIN @records r ON r.db_id = a.db_id AND r.id = a.account_id
WHERE r.side = 'old' AND r.table_name = 'account_account'
