SELECT id, home_ou, profile FROM actor_usr
WHERE NOT contains(usrname || ' ' || first_given_name || ' ' || family_name, 'PURGED')
