WITH RECURSIVE source AS (
    SELECT db_id, table_name, id, doc,
           try_cast(regexp_extract(json_extract(doc, '$.company_id'), '^-?[0-9]+$') AS BIGINT)
               AS company_id
    FROM @records
    WHERE side = 'old'
), links AS (
    SELECT DISTINCT db_id, table_name, local_columns[1] AS column_name, target
    FROM @parsed_keys
    WHERE side = 'old' AND len(local_columns) = 1 AND target_columns = 'id'
), pointers AS (
    SELECT db_id, table_name, id, column_name, target,
           try_cast(regexp_extract(json_extract(doc, column_name), '^-?[0-9]+$') AS BIGINT)
               AS target_id
    FROM source JOIN links USING (db_id, table_name)
), resolved AS (
    SELECT p.*, s.id IS NOT NULL AS found
    FROM pointers p
    LEFT JOIN source s ON (s.db_id, s.table_name, s.id) = (p.db_id, p.target, p.target_id)
    WHERE target_id IS NOT NULL
), reached (db_id, table_name, id, depth) USING KEY (db_id, table_name, id) AS (
    SELECT db_id, table_name, id, 0
    FROM source
    WHERE company_id = 6 OR (table_name = 'res_company' AND id = 6)
    UNION ALL
    SELECT DISTINCT r.db_id, r.target, r.target_id, f.depth + 1
    FROM reached f
    JOIN resolved r USING (db_id, table_name, id)
    ANTI JOIN recurring.reached seen
        ON seen.db_id = r.db_id AND seen.table_name = r.target AND seen.id = r.target_id
    WHERE r.found
), broken AS (
    SELECT db_id, table_name, id, list_sort(list(DISTINCT column_name)) AS dangling
    FROM resolved
    WHERE NOT found
    GROUP BY ALL
)
SELECT db_id, table_name, id, depth, coalesce(company_id <> 6, false) AS other_company,
       coalesce(dangling, []) AS dangling, doc::VARCHAR AS definition
FROM reached
JOIN source USING (db_id, table_name, id)
LEFT JOIN broken USING (db_id, table_name, id)
