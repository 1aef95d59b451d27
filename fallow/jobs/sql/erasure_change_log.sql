SELECT * FROM changes WHERE table_name <> 'container_user_bucket_item'
