SELECT p.user_id,
       (SELECT count(DISTINCT bucket_id) FROM campaign_items i WHERE i.user_id = p.user_id) AS buckets,
       CASE WHEN NOT EXISTS (FROM campaign_items i WHERE i.user_id = p.user_id) THEN 'not_staged'
            WHEN p.user_id IN (SELECT patron_id FROM eligible) THEN 'confirmed'
            WHEN a.id IS NULL THEN 'unknown_account'
            WHEN p.user_id NOT IN (SELECT patron_id FROM candidates) THEN 'not_candidate'
            ELSE 'held_back'
       END AS finding,
       EXISTS (FROM campaign_items i JOIN campaign_buckets b ON b.id = i.bucket_id
               WHERE i.user_id = p.user_id AND b.owning_lib = a.home_ou) AS in_home_bucket
FROM (SELECT user_id FROM campaign_items WHERE user_id IS NOT NULL UNION SELECT patron_id FROM eligible) p
LEFT JOIN actor_usr a ON a.id = p.user_id
