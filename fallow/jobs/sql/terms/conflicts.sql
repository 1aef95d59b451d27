-- Every pointer to an address from someone other than its owner.
SELECT a.usr AS user_id, a.id AS address_id, p.ref_table, p.ref_column, p.ref_id, p.referrer
FROM actor_usr_address a
JOIN (SELECT mailing_address, 'actor_usr', 'mailing_address', id, id FROM actor_usr
      UNION ALL
      SELECT billing_address, 'actor_usr', 'billing_address', id, id FROM actor_usr
      UNION ALL
      SELECT replaces, 'actor_usr_address', 'replaces', id, usr FROM actor_usr_address
     ) p (address_id, ref_table, ref_column, ref_id, referrer) ON p.address_id = a.id
WHERE a.usr IS NOT NULL AND p.referrer IS DISTINCT FROM a.usr
