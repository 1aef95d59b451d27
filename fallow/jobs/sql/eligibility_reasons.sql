SELECT patron_id, home_ou,
       (SELECT count(DISTINCT target_copy) FROM action_circulation
        WHERE usr = patron_id AND target_copy IN (SELECT id FROM asset_copy WHERE status = 3)) AS lost_copies,
       (SELECT max(xact_finish) FROM action_circulation WHERE usr = patron_id) AS last_loan_finish,
       (SELECT max(request_time) FROM action_hold_request WHERE usr = patron_id) AS last_hold_request,
       recent_loan, recent_hold,
       (SELECT count(*) FROM money_billable_xact WHERE usr = patron_id AND xact_finish IS NULL) AS open_bills,
       dormant AS eligible
FROM candidates
