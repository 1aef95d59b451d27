(SELECT bucket_id, user_id FROM campaign_items WHERE user_id IS NOT NULL
 EXCEPT
 SELECT bucket_id, user_id FROM decisions WHERE change_type = 'remove')
UNION
SELECT bucket_id, user_id FROM decisions WHERE change_type = 'add'
