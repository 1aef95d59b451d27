SELECT DISTINCT user_id FROM address_uses QUALIFY count(*) OVER (PARTITION BY address_id) > 1
