WITH contacts AS (
    SELECT id, nullif(regexp_replace(email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS email_to
    FROM partners
)
SELECT v.id AS voucher_id,
       CASE WHEN u.id IS NULL THEN 'no_owner'
            WHEN c.id IS NULL THEN 'no_partner'
            WHEN c.email_to IS NULL THEN 'no_address'
            ELSE 'queued' END AS status,
       u.name AS recipient_name, c.email_to
FROM vouchers v
LEFT JOIN identities u ON u.kind = 'user' AND u.id = v.invoice_owner
LEFT JOIN contacts c ON c.id = u.partner_id
