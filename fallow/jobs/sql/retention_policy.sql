SELECT l.*,
       (SELECT count(*) FROM actor_usr WHERE home_ou = l.library_id) AS accounts,
       (SELECT count(*) FROM actor_usr WHERE home_ou = l.library_id AND deleted) AS flagged_accounts
FROM libraries l
