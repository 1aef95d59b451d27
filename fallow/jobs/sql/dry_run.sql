SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT id FROM resolved) THEN 'missing'
            WHEN user_id IN (SELECT user_id FROM conflicts) THEN 'referenced'
            ELSE 'purged'
       END AS status
FROM targets
