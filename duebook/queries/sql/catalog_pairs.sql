-- Each column and object with its definition on both sides.
WITH items AS (SELECT DISTINCT * FROM db_dumps WHERE kind <> 'row')
SELECT coalesce(o.db_id, n.db_id) AS db_id, coalesce(o.kind, n.kind) AS kind,
       coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.name, n.name) AS name,
       o.name IS NOT NULL AS in_old, n.name IS NOT NULL AS in_new,
       o.definition AS old_definition, n.definition AS new_definition, n.is_nullable,
       in_old <> in_new OR o.definition IS DISTINCT FROM n.definition AS differs
FROM (FROM items WHERE side = 'old') o
FULL JOIN (FROM items WHERE side = 'new') n
  ON o.db_id = n.db_id AND o.kind = n.kind AND o.name = n.name
 AND o.table_name IS NOT DISTINCT FROM n.table_name
