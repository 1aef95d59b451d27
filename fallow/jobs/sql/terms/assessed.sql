-- Every account of a known library, with the outcome of each selection test.
SELECT *, NOT (lost_item OR recent_loan OR recent_hold OR open_bill) AS dormant
FROM (
    SELECT a.id AS patron_id, a.home_ou, a.profile, l.shortname, l.retention_years, l.cutoff,
           a.deleted IS TRUE AS flagged,
           contains(a.usrname || ' ' || a.first_given_name || ' ' || a.family_name, 'PURGED') IS FALSE AS unmarked,
           EXISTS (FROM permission_grp_tree WHERE id = a.profile AND parent = 2) AS in_patron_group,
           EXISTS (FROM action_circulation WHERE usr = a.id
                   AND target_copy IN (SELECT id FROM asset_copy WHERE status = 3)) AS lost_item,
           EXISTS (FROM action_circulation WHERE usr = a.id AND xact_finish > l.cutoff) AS recent_loan,
           EXISTS (FROM action_hold_request WHERE usr = a.id AND request_time > l.cutoff) AS recent_hold,
           EXISTS (FROM money_billable_xact WHERE usr = a.id AND xact_finish IS NULL) AS open_bill
    FROM actor_usr a
    JOIN libraries l ON l.library_id = a.home_ou
)
