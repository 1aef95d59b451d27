SELECT library_id, patron_id,
       printf('INSERT INTO container.user_bucket (owning_lib, owner, name) VALUES (%d, 1916108, %s) RETURNING id;',
              library_id, quoted) AS creation,
       printf('INSERT INTO container.user_bucket_item (bucket, target_user) VALUES ((%s), %d);',
              printf('SELECT id FROM container.user_bucket WHERE owning_lib = %d AND name = %s', library_id, quoted),
              patron_id) AS addition
FROM (SELECT home_ou AS library_id, patron_id,
             if(contains(shortname, '\'), 'E', '') || '''Purge Eligible - '
                 || replace(replace(shortname, '\', '\\'), '''', '''''') || '''' AS quoted
      FROM eligible)
