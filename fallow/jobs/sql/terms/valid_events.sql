SELECT DISTINCT bucket AS bucket_id, target_user AS user_id, change_type, event_id, event_time, staff,
       event_time < TIMESTAMPTZ '2024-02-01 00:00:00+00' AS in_time
FROM bucket_review_event
WHERE bucket IN (SELECT id FROM campaign_buckets)
  AND target_user IS NOT NULL AND event_time IS NOT NULL AND change_type IN ('add', 'remove')
