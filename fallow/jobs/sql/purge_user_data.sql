WITH sizes AS (
    SELECT table_name, count(is_row) AS rows_before
    FROM (SELECT table_name, true AS is_row FROM dependent_rows
          UNION ALL SELECT 'actor_usr', true FROM actor_usr
          UNION ALL SELECT unnest(['actor_usr', 'actor_usr_address', 'asset_copy', 'action_circulation',
                                   'action_hold_request', 'money_billable_xact', 'container_user_bucket',
                                   'container_user_bucket_item']), NULL)
    GROUP BY table_name
)
SELECT table_name, rows_before,
       count(*) FILTER (effect = 'deleted') AS rows_deleted,
       count(DISTINCT row_id) FILTER (effect <> 'deleted') AS rows_changed
FROM sizes LEFT JOIN changes USING (table_name)
GROUP BY table_name, rows_before
