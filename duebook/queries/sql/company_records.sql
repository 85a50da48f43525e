-- The old records that migrate with company 6, each with its table's spec.
SELECT db_id, table_name, id, doc, rules
FROM @records
JOIN @mapping_specs USING (table_name)
WHERE side = 'old'
  AND (json_extract(rules, '$.filter_by_company')::VARCHAR IS DISTINCT FROM 'true'
       OR json_extract(doc, '$.company_id')::VARCHAR = '6')
