SELECT u.ancestor AS unit_id, count(DISTINCT u.id) AS units, count(a.id) AS accounts,
       count(e.patron_id) AS eligible
FROM unit_ancestors u
LEFT JOIN actor_usr a ON a.home_ou = u.id
LEFT JOIN eligible e ON e.patron_id = a.id
GROUP BY u.ancestor
