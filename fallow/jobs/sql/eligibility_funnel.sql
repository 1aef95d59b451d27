SELECT home_ou AS library_id,
       count(*) AS accounts,
       count(*) FILTER (first_failure > 1) AS flagged,
       count(*) FILTER (first_failure > 2) AS unmarked,
       count(*) FILTER (first_failure > 3) AS candidates,
       count(*) FILTER (first_failure > 4) AS no_lost_item,
       count(*) FILTER (first_failure > 5) AS no_recent_loan,
       count(*) FILTER (first_failure > 6) AS no_recent_hold,
       count(*) FILTER (first_failure > 7) AS eligible
FROM (SELECT home_ou,
             list_position([flagged, unmarked, in_patron_group, NOT lost_item, NOT recent_loan,
                            NOT recent_hold, NOT open_bill, false], false) AS first_failure
      FROM assessed)
GROUP BY home_ou
