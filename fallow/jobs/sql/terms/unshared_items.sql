SELECT * FROM campaign_items ANTI JOIN sharers USING (user_id)
