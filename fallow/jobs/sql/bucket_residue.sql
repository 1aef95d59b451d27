SELECT b.id AS bucket_id, b.name AS bucket_name, count(i.user_id) AS items_before,
       count(i.user_id) FILTER (o.status IS DISTINCT FROM 'purged') AS remaining
FROM campaign_buckets b
LEFT JOIN campaign_items i ON i.bucket_id = b.id
LEFT JOIN outcomes o ON o.user_id = i.user_id
GROUP BY b.id, b.name
