WITH listed AS (SELECT DISTINCT * FROM campaign_items WHERE user_id IS NOT NULL)
SELECT id AS bucket_id,
       (SELECT count(*) FROM listed m WHERE m.bucket_id = id) AS members_before,
       (SELECT count(*) FROM (FROM listed EXCEPT FROM reviewed_members) m WHERE m.bucket_id = id) AS removed,
       (SELECT count(*) FROM (FROM reviewed_members EXCEPT FROM listed) m WHERE m.bucket_id = id) AS added,
       (SELECT count(*) FROM reviewed_members m WHERE m.bucket_id = id) AS members_after,
       (SELECT count(DISTINCT staff) FROM valid_events e WHERE e.bucket_id = id AND in_time) AS reviewers,
       (SELECT max(event_time) FROM valid_events e WHERE e.bucket_id = id AND in_time) AS last_edit,
       (SELECT count(*) FROM valid_events e WHERE e.bucket_id = id AND NOT in_time) AS late_edits
FROM campaign_buckets
