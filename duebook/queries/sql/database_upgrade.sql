WITH replaced AS (
    SELECT db_id, table_name, id, map(list(column_name), list(new_value)) AS updates
    FROM @guarded_replace
    WHERE changed
    GROUP BY ALL
),
accounts AS (
    SELECT *, 'account_account' AS table_name, account_id AS id FROM @account_company_upgrade
),
upgraded AS (
    SELECT db_id, table_name, id, bridge_company_id, cells IS NULL AS deleted,
           list_sort([{'name': k, 'value': doc ->> k} FOR k IN json_keys(doc)]) AS original,
           [{'name': c.name, 'value': coalesce(updates[c.name], c.value)} FOR c IN cells
            IF code_store IS NULL OR c.name NOT IN ('code', 'company_id', 'code_store')] AS kept,
           if(code_store IS NULL, [], [{'name': 'code_store', 'value': code_store}]) AS added
    FROM @records
    LEFT JOIN @table_cleanup USING (db_id, table_name, id)
    LEFT JOIN replaced USING (db_id, table_name, id)
    LEFT JOIN accounts USING (db_id, table_name, id)
    WHERE side = 'old'
)
SELECT db_id, table_name, id,
       CASE WHEN deleted THEN 'deleted'
            WHEN list_sort(kept || added) = original THEN 'unchanged'
            ELSE 'changed' END AS action,
       if(deleted, NULL, list_sort(kept || added)) AS cells, bridge_company_id
FROM upgraded
