SELECT bucket_id, user_id FROM campaign_items
