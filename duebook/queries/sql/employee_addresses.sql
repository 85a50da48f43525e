-- Each employee with the address at which a notice reaches them, if any.
SELECT e.id, e.parent_id, e.name,
       coalesce(nullif(regexp_replace(e.work_email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''),
                nullif(regexp_replace(p.email, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')) AS email_to
FROM identities e
LEFT JOIN identities u ON u.kind = 'user' AND u.id = e.user_id
LEFT JOIN partners p ON p.id = if(e.user_id IS NULL, e.partner_id, u.partner_id)
WHERE e.kind = 'employee'
