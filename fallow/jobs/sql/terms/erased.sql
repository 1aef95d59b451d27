SELECT id FROM actor_usr WHERE contains(usrname, '-PURGED-')
