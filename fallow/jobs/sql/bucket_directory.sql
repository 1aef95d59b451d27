SELECT (SELECT u.name FROM actor_org_unit u WHERE u.id = owning_lib) AS library_name, id AS bucket_id
FROM campaign_buckets
WHERE owning_lib IN (SELECT id FROM actor_org_unit)
