SELECT * FROM actor_usr_address ANTI JOIN (FROM targets EXCEPT SELECT user_id FROM conflicts) ON usr = user_id
