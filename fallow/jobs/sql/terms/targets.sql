SELECT DISTINCT user_id FROM campaign_items WHERE user_id <> 1
