SELECT db_id, id AS account_id,
       if(json_type(doc, '$.company_id') IN ('BIGINT', 'UBIGINT'), doc ->> 'company_id', NULL)
           ::BIGINT AS bridge_company_id,
       json_object(coalesce(bridge_company_id::VARCHAR, 'old_code'), doc ->> 'code')::VARCHAR
           AS code_store
FROM @records
WHERE side = 'old' AND table_name = 'account_account'
