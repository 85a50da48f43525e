SELECT db_id, view_id, view_name, arch_db, arch_prev
FROM @stored_views
WHERE model = 'res.partner' AND (contains(arch_db, 'team_id') OR contains(arch_prev, 'team_id'))
QUALIFY row_number() OVER (PARTITION BY db_id ORDER BY view_id DESC) <= 100
