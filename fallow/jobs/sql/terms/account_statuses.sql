SELECT id AS user_id,
       CASE WHEN id IN (FROM sharers) THEN 'shared_address'
            WHEN id IN (SELECT c.user_id FROM conflicts c) THEN 'referenced'
            ELSE 'purged'
       END AS status
FROM actor_usr
WHERE profile IS NOT NULL
