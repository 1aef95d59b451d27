WITH RECURSIVE walk AS (
    SELECT id, id AS ancestor, parent AS next, [id] AS path FROM permission_grp_tree
    UNION ALL
    SELECT w.id, g.id, g.parent, list_append(w.path, g.id)
    FROM walk w JOIN permission_grp_tree g ON g.id = w.next
    WHERE NOT list_contains(w.path, g.id)
)
SELECT id, ancestor, (len(path) - 1)::INTEGER AS depth, next IS NULL AS is_root FROM walk
