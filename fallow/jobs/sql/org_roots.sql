SELECT u.id, r.ancestor AS root_id, r.depth,
       (SELECT count(*) FROM actor_usr WHERE home_ou = u.id) AS accounts
FROM actor_org_unit u LEFT JOIN unit_ancestors r ON r.id = u.id AND r.is_root
