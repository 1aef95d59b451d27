SELECT id, profile, home_ou, dob FROM actor_usr WHERE profile IS NOT NULL AND id IN (FROM targets)
