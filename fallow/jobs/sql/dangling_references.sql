WITH all_rows AS (
    SELECT 'linked_record' AS input_table, * FROM linked_record
    UNION ALL BY NAME SELECT table_name AS input_table, * FROM dependent_rows
                      WHERE source_table IS NULL AND table_name <> 'container_user_bucket_item'
    UNION ALL BY NAME SELECT 'container_user_bucket_item' AS input_table, * FROM container_user_bucket_item
    UNION ALL BY NAME SELECT 'actor_usr' AS input_table, * FROM actor_usr
    UNION ALL BY NAME SELECT 'actor_org_unit' AS input_table, * FROM actor_org_unit
    UNION ALL BY NAME SELECT 'permission_grp_tree' AS input_table, * FROM permission_grp_tree
), cells AS (
    SELECT input_table, column_name, value
    FROM all_rows UNPIVOT (value FOR column_name IN (
        usr, patron, target_usr, target_user, owner, creator, editor, circ_staff, checkin_staff,
        requestor, fulfillment_staff, canceled_by, selector, allocator, closed_by, staff,
        notify_staff, context_user, collector, runner, mailing_address, billing_address, replaces,
        home_ou, parent_ou, owning_lib, profile, parent, target_copy, bucket))
), checks AS (
    SELECT input_table, unnest(names) AS column_name, ref_table FROM (VALUES
        ('actor_org_unit', ['parent_ou'], 'actor_org_unit'),
        ('permission_grp_tree', ['parent'], 'permission_grp_tree'),
        ('actor_usr', ['profile'], 'permission_grp_tree'),
        ('actor_usr', ['home_ou'], 'actor_org_unit'),
        ('actor_usr', ['mailing_address', 'billing_address'], 'actor_usr_address'),
        ('actor_usr_address', ['usr'], 'actor_usr'),
        ('actor_usr_address', ['replaces'], 'actor_usr_address'),
        ('asset_copy', ['creator', 'editor'], 'actor_usr'),
        ('action_circulation', ['usr', 'circ_staff', 'checkin_staff'], 'actor_usr'),
        ('action_circulation', ['target_copy'], 'asset_copy'),
        ('action_hold_request', ['usr', 'requestor', 'fulfillment_staff', 'canceled_by'], 'actor_usr'),
        ('money_billable_xact', ['usr'], 'actor_usr'),
        ('container_user_bucket', ['owning_lib'], 'actor_org_unit'),
        ('container_user_bucket', ['owner'], 'actor_usr'),
        ('container_user_bucket_item', ['bucket'], 'container_user_bucket'),
        ('container_user_bucket_item', ['target_user'], 'actor_usr'),
        ('linked_record', ['usr', 'patron', 'target_usr', 'owner', 'creator', 'editor', 'selector',
                           'allocator', 'closed_by', 'staff', 'notify_staff', 'context_user',
                           'collector', 'runner'], 'actor_usr')
    ) v (input_table, names, ref_table)
), known AS (
    SELECT 'actor_usr' AS ref_table, id FROM actor_usr
    UNION ALL SELECT 'actor_usr_address', id FROM actor_usr_address
    UNION ALL SELECT 'actor_org_unit', id FROM actor_org_unit
    UNION ALL SELECT 'permission_grp_tree', id FROM permission_grp_tree
    UNION ALL SELECT 'asset_copy', id FROM asset_copy
    UNION ALL SELECT 'container_user_bucket', id FROM container_user_bucket
)
SELECT input_table, column_name, checks.ref_table,
       count(value) AS filled_rows,
       count(value) FILTER (known.id IS NULL) AS dangling_rows,
       count(DISTINCT value) FILTER (known.id IS NULL) AS dangling_ids
FROM checks
LEFT JOIN cells USING (input_table, column_name)
LEFT JOIN known ON known.ref_table = checks.ref_table AND known.id = cells.value
GROUP BY ALL
