SELECT *, (SELECT count(*) FROM container_user_bucket_item WHERE bucket = b.id) AS item_count
FROM container_user_bucket b
WHERE id NOT IN (SELECT id FROM campaign_buckets)
