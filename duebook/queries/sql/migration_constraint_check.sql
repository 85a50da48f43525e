WITH migrated AS (SELECT * FROM @migrate_rows),
cells AS (
    SELECT db_id, table_name, id, cell.name AS column_name, cell.value, true AS present
    FROM migrated, unnest(list_append(cells, {'name': 'id', 'value': id::VARCHAR})) AS u(cell)
),
expected AS (
    SELECT DISTINCT db_id, table_name, id, name AS column_name, definition AS data_type,
                    is_nullable, column_default, true AS known
    FROM migrated JOIN db_dumps USING (db_id, table_name)
    WHERE side = 'new' AND kind = 'column'
),
judged AS (
    SELECT db_id, table_name, id, column_name,
           CASE WHEN known IS NULL THEN 'unknown_column'
                WHEN value IS NULL THEN
                    if(is_nullable = 'NO' AND (present OR column_default IS NULL),
                       'null_not_allowed', NULL)
                WHEN data_type IN ('smallint', 'integer', 'bigint')
                     AND NOT regexp_full_match(value, '-?[0-9]+')
                  OR data_type = 'smallint' AND try_cast(value AS SMALLINT) IS NULL
                  OR data_type = 'integer' AND try_cast(value AS INTEGER) IS NULL
                  OR data_type = 'bigint' AND try_cast(value AS BIGINT) IS NULL
                  OR data_type = 'boolean' AND value NOT IN ('true', 'false') THEN 'bad_value'
           END AS problem,
           data_type, value
    FROM cells FULL JOIN expected USING (db_id, table_name, id, column_name)
)
SELECT * FROM judged WHERE problem IS NOT NULL
