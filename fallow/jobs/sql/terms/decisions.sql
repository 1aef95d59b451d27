SELECT * EXCLUDE (in_time)
FROM valid_events
WHERE in_time
QUALIFY row_number() OVER (PARTITION BY bucket_id, user_id ORDER BY event_time DESC, event_id DESC) = 1
