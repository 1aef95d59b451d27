SELECT *,
       CASE WHEN table_name IN ('action_curbside', 'vandelay_session_tracker') THEN false
            WHEN table_name = 'auditor_actor_usr_address_history' THEN address_id IN (FROM targets)
            ELSE usr IN (FROM targets) OR patron IN (FROM targets)
                 OR target_usr IN (FROM targets) OR target_user IN (FROM targets)
       END IS TRUE AS is_deleted
FROM dependent_rows
