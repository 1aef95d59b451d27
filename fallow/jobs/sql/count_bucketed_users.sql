SELECT count(DISTINCT user_id) AS total_users FROM campaign_items
