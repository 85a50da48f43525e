SELECT db_id, side, table_name, table_name || '_id_seq' AS sequence_name,
       coalesce(max(id), 0) AS max_id, max_id + 1 AS restart_value, max_id + 2 AS next_id
FROM db_dumps
LEFT JOIN @records USING (db_id, side, table_name)
WHERE kind = 'column' AND name = 'id' AND table_name IS NOT NULL
GROUP BY db_id, side, table_name
