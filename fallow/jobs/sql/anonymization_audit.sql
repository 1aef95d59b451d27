SELECT user_id, column_name
FROM (SELECT id AS user_id,
             COLUMNS(['card', 'email', 'ident_value', 'ident_type2', 'ident_value2', 'photo_url', 'prefix',
                      'second_given_name', 'suffix', 'alias', 'guardian', 'day_phone', 'evening_phone',
                      'other_phone', 'mailing_address', 'billing_address', 'name_keywords']) IS NOT NULL,
             COLUMNS('^pref_') IS NOT NULL,
             COLUMNS(['first_given_name', 'family_name']) IS DISTINCT FROM usrname,
             COLUMNS(['active', 'barred', 'juvenile', 'master_account', 'super_user']) IS NOT FALSE,
             deleted IS NOT TRUE AS deleted,
             dayofyear(dob) <> 1 AS dob
      FROM actor_usr WHERE id IN (FROM erased))
UNPIVOT (broken FOR column_name IN (COLUMNS(* EXCLUDE (user_id))))
WHERE broken
