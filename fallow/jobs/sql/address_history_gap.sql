SELECT id AS audit_id, address_id, usr, if(is_deleted, 'wrongly_deleted', 'left_behind') AS finding
FROM judged_rows
WHERE source_table = 'auditor_actor_usr_address_history' AND is_deleted <> ((usr IN (FROM targets)) IS TRUE)
