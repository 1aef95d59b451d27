SELECT 1 AS phase, user_id AS subject_id, printf('SELECT actor.usr_delete(%d, 1);', user_id) AS statement
FROM unshared_items
UNION ALL
SELECT 2, id, printf('DELETE FROM container.user_bucket WHERE id = %d;', id) FROM campaign_buckets
