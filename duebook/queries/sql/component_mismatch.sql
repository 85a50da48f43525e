WITH bad AS (
    SELECT l.id
    FROM (SELECT id, unnest(order_lines) AS line FROM purchase_orders) l
    LEFT JOIN lookups c ON c.kind = 'component' AND c.code = l.line.component_2
    WHERE l.line.component_1 IS DISTINCT FROM c.parent_code
)
SELECT o.id AS order_id, count(bad.id) > 0 AS mismatch, count(bad.id) AS bad_lines
FROM purchase_orders o
LEFT JOIN bad ON bad.id = o.id
GROUP BY ALL
