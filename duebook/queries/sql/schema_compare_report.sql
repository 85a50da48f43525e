SELECT db_id, 'Tables ' || status AS category, count(table_name) AS table_count
FROM (
    SELECT db_id, unnest(['Added', 'Removed', 'Modified', 'Unchanged']) AS status
    FROM (SELECT DISTINCT db_id FROM db_dumps)
)
LEFT JOIN @table_diff USING (db_id, status)
GROUP BY ALL
