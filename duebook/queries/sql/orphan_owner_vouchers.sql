WITH orphans AS (SELECT id FROM @checked_users WHERE entry_id IS NULL)
SELECT v.id AS voucher_id, v.company_id, u.id AS owner_id, u.login AS owner_login,
       if(n.active AND n.id NOT IN (FROM orphans), n.id, NULL) AS new_owner_id,
       v.total_amount_incl_vat
FROM vouchers v
JOIN orphans o ON o.id = v.invoice_owner
JOIN identities u ON u.id = o.id
LEFT JOIN identities e ON e.kind = 'employee' AND e.id = u.employee_id
LEFT JOIN identities m ON m.kind = 'employee' AND m.id = e.parent_id
LEFT JOIN identities n ON n.kind = 'user' AND n.id = m.user_id
WHERE v.state IN ('reviewing', 'waiting_for_1st_approval')
