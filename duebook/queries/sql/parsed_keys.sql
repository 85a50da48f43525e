-- Each foreign key once per side, with its target and local columns, and how many its table has.
SELECT db_id, side, table_name, name,
       nullif(regexp_extract(definition, 'references\s+([^\s(]+)\s*\(([^)]+)\)', 1, 'i'), '')
           AS target,
       regexp_extract(definition, 'references\s+([^\s(]+)\s*\(([^)]+)\)', 2, 'i') AS target_columns,
       coalesce([trim(part) FOR part IN string_split(
           nullif(regexp_extract(definition, 'foreign key\s*\(([^)]+)\)', 1, 'i'), ''), ','
       )], []) AS local_columns,
       count(*) OVER (PARTITION BY db_id, side, table_name) AS key_count
FROM (SELECT DISTINCT * FROM db_dumps WHERE kind = 'foreign_key' AND table_name IS NOT NULL)
