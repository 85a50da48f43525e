WITH schedule AS (
    SELECT db_id, id AS company_id, (row_number() OVER (PARTITION BY db_id ORDER BY id))::INT AS wave
    FROM @records
    WHERE side = 'old' AND table_name = 'res_company'
), arrivals AS (
    SELECT db_id, table_name, id, 0 AS wave,
           list_sort([{'name': k, 'value': doc ->> k} FOR k IN json_keys(doc)]) AS cells
    FROM @records
    WHERE side = 'new'
    UNION ALL
    SELECT db_id, table_name, id, wave, cells
    FROM @mapped_records
    JOIN schedule USING (db_id)
    WHERE NOT by_company OR company = company_id::VARCHAR
), compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY db_id, table_name, id ORDER BY wave) AS earlier
    FROM arrivals
), counted AS (
    SELECT db_id, s.wave, table_name, company_id,
           count(*) FILTER (c.wave = s.wave AND earlier IS NULL) AS inserted,
           count(*) FILTER (c.wave = s.wave AND earlier IS NOT NULL AND earlier IS DISTINCT FROM cells)
               AS changed,
           count(*) FILTER (c.wave = s.wave AND earlier IS NOT DISTINCT FROM cells) AS identical,
           count(*) FILTER (c.wave <= s.wave AND earlier IS NULL) AS row_count
    FROM (SELECT * FROM schedule, (SELECT table_name FROM @mapping_specs)) s
    LEFT JOIN compared c USING (db_id, table_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (row_count), row_count - inserted - changed - identical AS untouched, row_count
FROM counted
