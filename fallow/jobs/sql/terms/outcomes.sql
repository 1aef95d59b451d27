SELECT user_id, coalesce(status, 'missing') AS status
FROM targets LEFT JOIN account_statuses USING (user_id)
