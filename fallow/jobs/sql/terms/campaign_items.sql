SELECT bucket AS bucket_id, target_user AS user_id
FROM container_user_bucket_item
WHERE bucket IN (SELECT id FROM campaign_buckets)
