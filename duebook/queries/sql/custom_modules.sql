WITH modules AS (
    SELECT feed, split_part(path, '/', 2) AS module
    FROM landed_files
    WHERE is_dir AND regexp_full_match(path, 'addons/[^/]+')
)
SELECT module FROM modules WHERE feed = 'tree_old'
EXCEPT
SELECT module FROM modules WHERE feed = 'tree_new'
