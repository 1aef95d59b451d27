SELECT * FROM container_user_bucket WHERE starts_with(name, 'Purge Eligible - ')
