WITH owners AS (
    SELECT id, replaces, usr AS old_owner,
           coalesce((SELECT min(user_id) FROM address_uses u
                     WHERE u.address_id = a.id AND a.usr IN (SELECT id FROM resolved)
                       AND user_id NOT IN (SELECT id FROM resolved)), usr) AS new_owner
    FROM actor_usr_address a
), pointers AS (
    FROM (SELECT id, mailing_address, billing_address FROM actor_usr WHERE id IN (SELECT id FROM resolved))
    UNPIVOT (address_id FOR column_name IN (mailing_address, billing_address))
)
SELECT 'actor_usr_address' AS table_name, id AS row_id, 'usr' AS column_name,
       old_owner AS old_value, new_owner AS new_value
FROM owners WHERE old_owner <> new_owner
UNION ALL
SELECT 'actor_usr', id, column_name, address_id, NULL
FROM pointers p WHERE NOT EXISTS (FROM owners o WHERE o.id = p.address_id AND o.new_owner = p.id)
UNION ALL
SELECT 'actor_usr_address', later.id, 'replaces', later.replaces, NULL
FROM owners later JOIN owners earlier ON earlier.id = later.replaces
WHERE earlier.new_owner IN (SELECT id FROM resolved) AND later.new_owner IS DISTINCT FROM earlier.new_owner
