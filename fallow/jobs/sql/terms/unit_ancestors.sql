WITH RECURSIVE walk AS (
    SELECT id, id AS ancestor, parent_ou AS next, [id] AS path FROM actor_org_unit
    UNION ALL
    SELECT w.id, u.id, u.parent_ou, list_append(w.path, u.id)
    FROM walk w JOIN actor_org_unit u ON u.id = w.next
    WHERE NOT list_contains(w.path, u.id)
)
SELECT id, ancestor, (len(path) - 1)::INTEGER AS depth, next IS NULL AS is_root FROM walk
