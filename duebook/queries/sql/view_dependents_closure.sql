-- Walks down from each mention one link at a time, and stops at the next mention.
WITH RECURSIVE views AS (
    SELECT *, (contains(arch_db, term) OR contains(arch_prev, term)) IS TRUE AS mentions
    FROM (SELECT *, unnest(['detailed_type', 'ubl_cii_format']) AS term FROM @stored_views)
),
broken AS (
    SELECT db_id, term, view_id, view_id AS source_view_id, 0 AS depth FROM views WHERE mentions
    UNION ALL
    SELECT v.db_id, v.term, v.view_id, p.source_view_id, p.depth + 1
    FROM broken p JOIN views v ON v.db_id = p.db_id AND v.term = p.term AND v.inherit_id = p.view_id
    WHERE NOT v.mentions
)
FROM broken
