-- From the full reachability relation, which suits only small catalogs.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT db_id, table_name FROM db_dumps
    WHERE side = 'new' AND kind = 'column' AND table_name IS NOT NULL
),
edges AS (
    SELECT DISTINCT k.db_id, k.table_name, k.target
    FROM @parsed_keys k
    JOIN nodes t ON t.db_id = k.db_id AND t.table_name = k.target
    WHERE k.side = 'new'
),
reach(db_id, table_name, target) AS (
    SELECT db_id, table_name, table_name FROM nodes
    UNION
    SELECT r.db_id, r.table_name, e.target
    FROM reach r JOIN edges e ON e.db_id = r.db_id AND e.table_name = r.target
),
grouped AS (
    SELECT a.db_id, a.table_name, min(a.target) AS load_group, count(*)::INT AS group_size
    FROM reach a
    JOIN reach b ON b.db_id = a.db_id AND b.table_name = a.target AND b.target = a.table_name
    GROUP BY ALL
),
needs AS (
    SELECT DISTINCT e.db_id, a.load_group, b.load_group AS needed
    FROM edges e
    JOIN grouped a ON a.db_id = e.db_id AND a.table_name = e.table_name
    JOIN grouped b ON b.db_id = e.db_id AND b.table_name = e.target
    WHERE a.load_group <> b.load_group
),
paths(db_id, load_group, steps) AS (
    SELECT db_id, load_group, 0 FROM grouped
    UNION
    SELECT n.db_id, n.load_group, p.steps + 1
    FROM paths p JOIN needs n ON n.db_id = p.db_id AND n.needed = p.load_group
)
SELECT db_id, table_name, load_group, group_size, max(steps) AS wave
FROM grouped JOIN paths USING (db_id, load_group)
GROUP BY ALL
