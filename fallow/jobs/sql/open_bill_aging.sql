SELECT library_id, oldest_year, count(*) AS accounts, sum(bills)::BIGINT AS open_bills
FROM (SELECT home_ou AS library_id,
             coalesce(year(min(xact_start) AT TIME ZONE 'UTC'), 0)::INTEGER AS oldest_year,
             count(*) AS bills
      FROM candidates JOIN money_billable_xact ON usr = patron_id AND xact_finish IS NULL
      WHERE NOT (lost_item OR recent_loan OR recent_hold)
      GROUP BY patron_id, home_ou)
GROUP BY library_id, oldest_year
