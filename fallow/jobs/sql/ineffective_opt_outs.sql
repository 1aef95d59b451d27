SELECT e.bucket_id, e.user_id, max(event_time) AS last_removal,
       CASE WHEN count(m.user_id) = 0 THEN 'other_bucket'
            WHEN bool_or(in_time) THEN 'put_back'
            ELSE 'too_late'
       END AS reason
FROM valid_events e
LEFT JOIN reviewed_members m ON m.bucket_id = e.bucket_id AND m.user_id = e.user_id
WHERE change_type = 'remove' AND e.user_id IN (SELECT user_id FROM reviewed_members)
GROUP BY e.bucket_id, e.user_id
