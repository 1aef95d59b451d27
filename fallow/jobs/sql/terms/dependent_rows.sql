-- The rows of every table that has an account column. Items take their bucket as id.
SELECT source_table AS table_name, * FROM linked_record
UNION ALL BY NAME SELECT 'actor_usr_address' AS table_name, * FROM actor_usr_address
UNION ALL BY NAME SELECT 'asset_copy' AS table_name, * FROM asset_copy
UNION ALL BY NAME SELECT 'action_circulation' AS table_name, * FROM action_circulation
UNION ALL BY NAME SELECT 'action_hold_request' AS table_name, * FROM action_hold_request
UNION ALL BY NAME SELECT 'money_billable_xact' AS table_name, * FROM money_billable_xact
UNION ALL BY NAME SELECT 'container_user_bucket' AS table_name, * FROM container_user_bucket
UNION ALL BY NAME SELECT 'container_user_bucket_item' AS table_name, bucket AS id, target_user
                  FROM container_user_bucket_item
