-- The users of complete directories, with the lowest id among their directory entries.
SELECT u.id, c.deactivate_attribute, min(e.id) AS entry_id
FROM identities u
JOIN lookups c ON c.kind = 'ldap_config' AND c.id = u.ldap_config_id AND c.snapshot_complete
LEFT JOIN identities e
  ON e.kind = 'entry' AND e.ldap_config_id = u.ldap_config_id
 AND upper(e.ldap_dn) = upper(u.ldap_dn)
WHERE u.kind = 'user' AND u.ldap_dn <> ''
GROUP BY ALL
