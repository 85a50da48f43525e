WITH records AS MATERIALIZED @records
SELECT db_id, table_name, id,
       CASE WHEN n.doc IS NULL THEN 'inserted' WHEN o.doc IS NULL THEN 'kept' ELSE 'replaced' END
           AS action,
       coalesce(o.doc, n.doc) AS definition
FROM (FROM records WHERE side = 'old') o
FULL JOIN (FROM records WHERE side = 'new') n USING (db_id, table_name, id)
