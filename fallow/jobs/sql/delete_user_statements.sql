SELECT user_id, printf('SELECT actor.usr_delete(%d, 1);', user_id) AS statement FROM unshared_items
