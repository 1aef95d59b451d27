SELECT * EXCLUDE (referrer) FROM conflicts WHERE user_id IN (FROM targets)
