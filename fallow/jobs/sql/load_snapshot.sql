SELECT 'linked_record' AS input_table, source_table AS table_name,
       count(*) AS row_count, min(id) AS min_key, max(id) AS max_key
FROM linked_record GROUP BY source_table
UNION ALL
SELECT name, * FROM (
    SELECT 'actor_org_unit' AS name, count(*), min(id), max(id) FROM actor_org_unit
    UNION ALL SELECT 'permission_grp_tree', count(*), min(id), max(id) FROM permission_grp_tree
    UNION ALL SELECT 'actor_usr', count(*), min(id), max(id) FROM actor_usr
    UNION ALL SELECT 'actor_usr_address', count(*), min(id), max(id) FROM actor_usr_address
    UNION ALL SELECT 'asset_copy', count(*), min(id), max(id) FROM asset_copy
    UNION ALL SELECT 'action_circulation', count(*), min(id), max(id) FROM action_circulation
    UNION ALL SELECT 'action_hold_request', count(*), min(id), max(id) FROM action_hold_request
    UNION ALL SELECT 'money_billable_xact', count(*), min(id), max(id) FROM money_billable_xact
    UNION ALL SELECT 'container_user_bucket', count(*), min(id), max(id) FROM container_user_bucket
    UNION ALL SELECT 'container_user_bucket_item', count(*), min(bucket), max(bucket) FROM container_user_bucket_item
    UNION ALL SELECT 'bucket_review_event', count(*), min(event_id), max(event_id) FROM bucket_review_event
)
