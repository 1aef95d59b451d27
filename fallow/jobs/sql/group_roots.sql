SELECT g.id, r.ancestor AS root_id, r.depth,
       (SELECT count(*) FROM actor_usr WHERE profile = g.id) AS accounts
FROM permission_grp_tree g LEFT JOIN group_ancestors r ON r.id = g.id AND r.is_root
