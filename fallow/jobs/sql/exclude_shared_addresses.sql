SELECT bucket_id, user_id FROM unshared_items
