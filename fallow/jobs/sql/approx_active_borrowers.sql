WITH years AS (
    SELECT DISTINCT home_ou, usr, year(day)::INTEGER AS active_year
    FROM activity JOIN actor_usr a ON a.id = usr
    WHERE home_ou IN (SELECT id FROM actor_org_unit)
)
SELECT home_ou AS library_id, active_year AS since_year,
       (SELECT count(DISTINCT usr) FROM years later
        WHERE later.home_ou = y.home_ou AND later.active_year >= y.active_year) AS active_accounts
FROM (SELECT DISTINCT home_ou, active_year FROM years) y
