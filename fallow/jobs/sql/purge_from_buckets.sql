SELECT user_id, status FROM outcomes
