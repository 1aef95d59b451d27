SELECT user_id, table_name, count(*) FILTER (is_subject) AS subject_rows, count(*) FILTER (NOT is_subject) AS agent_cells
FROM (SELECT table_name, user_id, is_subject FROM account_cells WHERE NOT is_subject
      UNION ALL
      SELECT table_name, unnest(list_distinct([usr, patron, target_usr, target_user])), true FROM dependent_rows)
WHERE user_id IN (FROM targets)
GROUP BY user_id, table_name
