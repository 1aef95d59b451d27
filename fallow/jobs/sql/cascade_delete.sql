SELECT table_name, id, coalesce(usr, patron, target_usr) AS subject
FROM judged_rows
WHERE NOT is_deleted AND (source_table IS NOT NULL OR table_name = 'money_billable_xact')
