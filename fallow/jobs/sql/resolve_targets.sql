SELECT id AS user_id, profile, home_ou, dob FROM resolved
