SELECT id AS user_id, mailing_address AS address_id FROM actor_usr WHERE mailing_address IS NOT NULL
UNION
SELECT id, billing_address FROM actor_usr WHERE billing_address IS NOT NULL
