-- Walks up one link at a time, remembering who was met.
WITH RECURSIVE employees AS MATERIALIZED @employee_addresses,
walk(employee_id, manager_id, next_id, hops, email_to, met) AS (
    SELECT id, id, parent_id, 0, NULL::VARCHAR, [id] FROM employees
    UNION ALL
    SELECT w.employee_id, m.id, m.parent_id, w.hops + 1, m.email_to, list_append(w.met, m.id)
    FROM walk w
    JOIN employees m ON m.id = w.next_id
    WHERE w.email_to IS NULL AND NOT list_contains(w.met, m.id)
)
SELECT e.id AS employee_id, w.manager_id, w.hops, w.email_to
FROM employees e
LEFT JOIN walk w ON w.employee_id = e.id AND w.email_to IS NOT NULL
