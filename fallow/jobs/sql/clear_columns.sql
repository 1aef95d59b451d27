SELECT * REPLACE (if(usr IN (FROM targets), NULL, replaces) AS replaces) FROM actor_usr_address
