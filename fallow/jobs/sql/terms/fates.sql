WITH placed AS (
    -- A new bucket has no id here, so no event can touch it.
    SELECT min(b.id) AS bucket_id, patron_id AS user_id
    FROM eligible
    LEFT JOIN campaign_buckets b ON b.owning_lib = home_ou AND b.name = 'Purge Eligible - ' || shortname
    WHERE shortname IS NOT NULL
    GROUP BY patron_id HAVING count(*) = 1
), staged AS (
    FROM placed UNION FROM campaign_items
), remaining AS (
    SELECT user_id FROM (FROM staged EXCEPT SELECT bucket_id, user_id FROM decisions WHERE change_type = 'remove')
    UNION
    SELECT user_id FROM decisions WHERE change_type = 'add'
)
SELECT user_id, user_id IN (SELECT patron_id FROM eligible) AS eligible,
       CASE WHEN user_id IN (FROM remaining) THEN coalesce(s.status, 'missing')
            WHEN user_id IN (SELECT user_id FROM staged) THEN 'kept'
            ELSE 'unplaced'
       END AS status
FROM (FROM remaining UNION SELECT user_id FROM staged UNION SELECT patron_id FROM eligible)
LEFT JOIN account_statuses s USING (user_id)
WHERE user_id <> 1
