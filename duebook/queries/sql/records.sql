-- Each dumped record once.
SELECT DISTINCT db_id, side, table_name, try_cast(name AS BIGINT) AS id,
       if(json_valid(definition), definition, NULL) AS doc
FROM db_dumps
WHERE kind = 'row' AND table_name IS NOT NULL AND regexp_full_match(name, '-?[0-9]+')
  AND id IS NOT NULL AND json_type(doc) = 'OBJECT'
