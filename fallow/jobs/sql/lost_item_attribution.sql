SELECT usr AS patron_id, target_copy AS copy_id, count(*) AS loans, last_loan_id, last_borrower,
       last_borrower IS NOT DISTINCT FROM usr AS had_it_last
FROM (SELECT usr, target_copy,
             first_value(id) OVER latest_first AS last_loan_id,
             first_value(usr) OVER latest_first AS last_borrower
      FROM action_circulation
      WHERE target_copy IN (SELECT id FROM asset_copy WHERE status = 3)
      WINDOW latest_first AS (PARTITION BY target_copy ORDER BY xact_start DESC NULLS LAST, id DESC))
WHERE usr IN (SELECT c.patron_id FROM candidates c)
GROUP BY usr, target_copy, last_loan_id, last_borrower
