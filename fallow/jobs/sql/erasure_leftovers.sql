SELECT table_name, row_id, column_name, user_id,
       if(is_subject AND (table_name, column_name) <> ('vandelay_session_tracker', 'usr'), 'delete', 'reassign') AS remedy
FROM account_cells
WHERE user_id IN (FROM erased) AND (table_name, column_name) <> ('action_curbside', 'patron')
