SELECT id, home_ou, profile FROM actor_usr WHERE deleted
