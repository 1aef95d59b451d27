SELECT table_name, id AS row_id, '*' AS column_name, 'deleted' AS effect FROM judged_rows WHERE is_deleted
UNION ALL
SELECT c.table_name, c.row_id, c.column_name, 'reassigned'
FROM account_cells c
SEMI JOIN judged_rows r ON r.table_name = c.table_name AND r.id = c.row_id AND NOT r.is_deleted
WHERE c.user_id IN (FROM targets)
  AND (NOT c.is_subject OR (c.table_name = 'vandelay_session_tracker' AND c.column_name = 'usr'))
UNION ALL
SELECT table_name, id, 'name', 'renamed'
FROM judged_rows
WHERE NOT is_deleted AND table_name IN (FROM named_tables) AND owner IN (FROM targets) AND name IS NOT NULL
UNION ALL
SELECT source_table, id, 'notes', 'cleared'
FROM linked_record
WHERE source_table = 'action_curbside' AND patron IN (FROM targets) AND notes IS NOT NULL
UNION ALL
SELECT 'actor_usr', id, 'active', 'deactivated' FROM actor_usr WHERE id IN (FROM targets) AND active IS NOT FALSE
UNION ALL
SELECT 'actor_usr', id, pointer, 'cleared'
FROM actor_usr UNPIVOT (value FOR pointer IN (card, mailing_address, billing_address))
WHERE id IN (FROM targets)
