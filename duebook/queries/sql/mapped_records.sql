-- The old records of all companies as their specs map them.
WITH offered AS (
    SELECT db_id, table_name, id, doc, rules,
           json_extract(rules, '$.default_field_mapping') AS constants,
           json_extract(rules, '$.normal_mapping') AS normal,
           list_concat(
               [{'name': k, 'value': constants ->> k} FOR k IN json_keys(constants)],
               [{'name': normal ->> k, 'value': if(k = 'id', id::VARCHAR, doc ->> k)}
                FOR k IN list_sort(json_keys(normal))],
               [{'name': k, 'value': doc ->> k} FOR k IN json_keys(rules, '$.many2one_mapping')],
               []
           ) AS candidates
    FROM @records
    JOIN @mapping_specs USING (table_name)
    WHERE side = 'old'
)
SELECT db_id, table_name, id, json_extract(doc, '$.company_id')::VARCHAR AS company,
       json_extract(rules, '$.filter_by_company')::VARCHAR IS NOT DISTINCT FROM 'true' AS by_company,
       list_sort(list_filter(candidates, lambda c, i:
           c.name <> 'id' AND list_position([other.name FOR other IN candidates], c.name) = i
       )) AS cells
FROM offered
