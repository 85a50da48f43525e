WITH RECURSIVE views AS MATERIALIZED @stored_views,
levels AS (
    SELECT db_id, term, 0 AS depth, view_id, view_name, inherit_id
    FROM (SELECT *, unnest(['detailed_type', 'ubl_cii_format']) AS term FROM views)
    WHERE contains(arch_db, term) OR contains(arch_prev, term)
    UNION ALL
    SELECT v.db_id, p.term, p.depth + 1, v.view_id, v.view_name, v.inherit_id
    FROM levels p JOIN views v ON v.db_id = p.db_id AND v.inherit_id = p.view_id
    WHERE p.depth < 2
)
FROM levels
