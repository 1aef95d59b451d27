SELECT table_name, id AS row_id, column_name, user_id,
       column_name IN ('usr', 'patron', 'target_usr', 'target_user') AS is_subject
FROM dependent_rows
UNPIVOT (user_id FOR column_name IN (
    usr, patron, target_usr, target_user, owner, creator, editor, circ_staff, checkin_staff,
    requestor, fulfillment_staff, canceled_by, selector, allocator, closed_by, staff, notify_staff,
    context_user, collector, runner))
