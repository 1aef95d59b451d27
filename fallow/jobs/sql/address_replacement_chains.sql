WITH RECURSIVE walk AS (
    SELECT id AS address_id, replaces AS next, [id] AS path, [usr] AS owners
    FROM actor_usr_address WHERE replaces IS NOT NULL
    UNION ALL
    SELECT w.address_id, a.replaces, list_append(w.path, a.id), list_append(w.owners, a.usr)
    FROM walk w JOIN actor_usr_address a ON a.id = w.next
    WHERE NOT list_contains(w.path, a.id)
)
SELECT address_id,
       CASE WHEN next IS NULL THEN 'complete' WHEN list_contains(path, next) THEN 'loop' ELSE 'dangling' END AS state,
       if(state = 'loop', NULL, path[-1]) AS origin_id,
       if(state = 'loop', NULL, len(path) - 1)::INTEGER AS hops,
       if(state = 'loop', NULL, list_unique(owners))::INTEGER AS owners
FROM walk
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY address_id)
