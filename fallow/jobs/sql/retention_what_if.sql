WITH histories AS (
    SELECT home_ou, lost_item OR open_bill AS blocked,
           (SELECT max(active_at AT TIME ZONE 'UTC') FROM activity WHERE usr = patron_id) AS latest,
           (SELECT count(*) FROM action_circulation WHERE usr = patron_id) AS loans,
           unnest(range(1, 11))::INTEGER AS years
    FROM candidates
), judged AS (
    SELECT *, NOT blocked AND (latest > TIMESTAMP '2024-02-29 12:00:00' - to_years(years)) IS NOT TRUE AS due
    FROM histories
)
SELECT home_ou AS library_id, years AS retention_years,
       count(*) FILTER (due) AS eligible, sum(if(due, loans, 0))::BIGINT AS loans
FROM judged GROUP BY home_ou, years
