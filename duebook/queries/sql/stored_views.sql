-- The views of the old databases.
SELECT db_id, id AS view_id, doc ->> 'name' AS view_name, doc ->> 'model' AS model,
       try_cast(doc ->> 'inherit_id' AS BIGINT) AS inherit_id,
       doc ->> 'arch_db' AS arch_db, doc ->> 'arch_prev' AS arch_prev
FROM @records
WHERE side = 'old' AND table_name = 'ir_ui_view'
