SELECT id, usrname, active, card, mailing_address, billing_address FROM actor_usr WHERE id NOT IN (FROM targets)
UNION ALL
SELECT id, usrname, false, NULL, NULL, NULL FROM actor_usr WHERE id IN (FROM targets)
