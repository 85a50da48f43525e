SELECT v.id AS voucher_id,
       CASE WHEN u.id IS NULL THEN 'no_owner'
            WHEN m.id IS NULL THEN 'no_manager'
            WHEN m.email_to IS NULL THEN 'no_address'
            ELSE 'queued' END AS status,
       m.id AS manager_id, m.name AS recipient_name, m.email_to
FROM vouchers v
LEFT JOIN identities u ON u.kind = 'user' AND u.id = v.invoice_owner
LEFT JOIN identities e ON e.kind = 'employee' AND e.id = u.employee_id
LEFT JOIN @employee_addresses m ON m.id = e.parent_id
