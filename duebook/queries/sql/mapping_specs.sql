-- The stored specs that are JSON objects.
SELECT code AS table_name, if(json_valid(spec), spec, NULL) AS rules
FROM lookups
WHERE kind = 'mapping' AND json_type(rules) = 'OBJECT'
