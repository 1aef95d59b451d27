SELECT bucket, target_user
FROM container_user_bucket_item
WHERE NOT EXISTS (FROM decisions WHERE bucket_id = bucket AND user_id = target_user AND change_type = 'remove')
UNION ALL
(SELECT bucket_id, user_id FROM decisions WHERE change_type = 'add' EXCEPT FROM campaign_items)
