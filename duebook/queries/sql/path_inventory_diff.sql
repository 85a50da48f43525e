WITH entries AS (
    SELECT DISTINCT feed, path, is_dir, if(feed = 'tree_old', 'tree_new', 'tree_old') AS missing_in
    FROM landed_files
    WHERE feed IN ('tree_old', 'tree_new') AND NOT regexp_matches(
        '/' || path || if(is_dir, '/', ''),
        '/(\.venv|\.git|\.idea|\.vscode|__pycache__|i18n|tests)/'
    )
),
missing AS (
    FROM entries a
    ANTI JOIN entries b ON b.feed = a.missing_in AND b.path = a.path AND b.is_dir = a.is_dir
)
SELECT missing_in, 'folder' AS kind, path, NULL AS module FROM missing WHERE is_dir
UNION ALL
SELECT missing_in, 'module', path, split_part(path, '/', -1)
FROM missing
WHERE is_dir AND split_part(path, '/', -2) = 'addons'
UNION ALL
SELECT missing_in, 'file', path, split_part(path, '/', 2)
FROM missing f
WHERE NOT is_dir AND contains('/' || path, '/addons/') AND NOT EXISTS (
    FROM missing d
    WHERE d.is_dir AND d.missing_in = f.missing_in AND starts_with(f.path, d.path || '/')
)
