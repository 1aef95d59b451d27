SELECT id AS bucket_id, name AS bucket_name, target_user AS user_id
FROM container_user_bucket_item JOIN container_user_bucket ON id = bucket AND bucket = 692
