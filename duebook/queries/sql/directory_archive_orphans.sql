WITH users AS (
    SELECT *, id IN (SELECT id FROM @checked_users WHERE entry_id IS NULL) AS orphaned
    FROM identities
    WHERE kind = 'user'
)
SELECT u.id AS user_id, u.login, u.orphaned, if(u.orphaned, false, u.active) AS active,
       if(u.orphaned, 'local', u.user_source) AS user_source,
       if(u.orphaned, NULL, u.ldap_dn) AS ldap_dn, u.partner_id,
       if(p.id IN (SELECT partner_id FROM users WHERE orphaned), false, p.active) AS partner_active
FROM users u
LEFT JOIN partners p ON p.id = u.partner_id
