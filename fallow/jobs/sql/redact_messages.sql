SELECT id, usr,
       if(editor IN (FROM targets), 1, editor) AS editor,
       if(usr IN (FROM targets), 'purged', title) AS title,
       if(usr IN (FROM targets), 'purged', message) AS message,
       if(usr IN (FROM targets), TIMESTAMPTZ '2024-02-29 12:00:00+00', read_date) AS read_date
FROM linked_record WHERE source_table = 'actor_usr_message'
