WITH pairs AS (
    SELECT u.id, u.login, u.name, u.active, e.id IS NOT NULL AS found,
           if(json_valid(e.attributes), e.attributes, NULL) AS attrs,
           attrs ->> c.deactivate_attribute AS disabled,
           [upper(dn) FOR dn IN coalesce(u.group_dns, []) IF dn <> ''] AS user_groups,
           [upper(dn) FOR dn IN coalesce(e.group_dns, []) IF dn <> ''] AS entry_groups,
           if(json_type(attrs, 'uid') = 'ARRAY', attrs ->> '$.uid[*]', [attrs ->> 'uid']) AS uids,
           if(json_type(attrs, 'cn') = 'ARRAY', attrs ->> '$.cn[*]', [attrs ->> 'cn']) AS cns
    FROM @checked_users c
    JOIN identities u ON u.id = c.id
    LEFT JOIN identities e ON e.id = c.entry_id
),
compared AS (
    SELECT id, found, list_filter([
        if(upper(disabled) = if(active, 'TRUE', 'FALSE'), 'active', NULL),
        if(list_sort(list_distinct(user_groups)) <> list_sort(list_distinct(entry_groups)),
           'groups', NULL),
        if(list_distinct([login]) <> list_distinct(uids), 'login', NULL),
        if(list_distinct([name]) <> list_distinct(cns), 'name', NULL)
    ], lambda field: found AND field IS NOT NULL) AS discrepancies
    FROM pairs
)
SELECT id AS user_id, found, if(found AND discrepancies = [], 'success', 'failed') AS status,
       discrepancies
FROM compared
