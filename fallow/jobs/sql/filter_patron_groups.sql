SELECT id, home_ou, profile FROM actor_usr WHERE profile IN (SELECT id FROM permission_grp_tree WHERE parent = 2)
