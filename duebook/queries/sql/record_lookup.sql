WITH wanted(lookup_name, table_name, path, texts, numbers) AS (VALUES
    ('action_model', 'ir_act_window', '$.res_model', ['stock.item'], []),
    ('action_id', 'ir_act_window', NULL, [], [2]),
    ('action_views', 'ir_act_window_view', '$.act_window_id', [], [2]),
    ('module_data', 'ir_model_data', '$.module', ['audit_trail', 'web_extra'], []),
    ('view_file', 'ir_ui_view', '$.arch_fs',
     ['ba_suite/views/main.xml', 'zor_suite/views/main.xml'], []),
    ('account_label', 'account_account', '$.name.en_US', ['Freight', 'Café Services', ''], [])
)
SELECT lookup_name, db_id, table_name, id, doc AS definition
FROM @records
JOIN wanted USING (table_name)
WHERE side = 'old'
  AND CASE WHEN path IS NULL THEN list_contains(numbers, id)
           WHEN json_type(doc, path) = 'VARCHAR' THEN list_contains(texts, doc ->> path)
           ELSE list_contains(numbers, try_cast(doc ->> path AS DOUBLE)) END
