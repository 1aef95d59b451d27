SELECT patron_id, home_ou, count(*) AS open_loans, count(DISTINCT target_copy) AS copies_out,
       max(xact_start) AS latest_start, coalesce(bool_or(xact_start > cutoff), false) AS started_recently
FROM eligible JOIN action_circulation ON usr = patron_id AND xact_finish IS NULL
GROUP BY patron_id, home_ou
