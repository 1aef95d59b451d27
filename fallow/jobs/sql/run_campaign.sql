SELECT user_id, eligible, status FROM fates
