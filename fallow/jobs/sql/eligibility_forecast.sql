SELECT library_id, due_month, count(*) AS accounts,
       (sum(count(*)) OVER (PARTITION BY library_id ORDER BY due_month))::BIGINT AS accounts_to_date
FROM (SELECT home_ou AS library_id,
             (date_trunc('month', (SELECT max(day) FROM activity WHERE usr = patron_id))
                 + to_years(retention_years))::DATE AS due_month
      FROM candidates
      WHERE (recent_loan OR recent_hold) AND NOT lost_item AND NOT open_bill)
GROUP BY library_id, due_month
