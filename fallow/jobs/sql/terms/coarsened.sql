SELECT r.id,
       (SELECT ancestor FROM group_ancestors g WHERE g.id = r.profile AND is_root) AS profile,
       (SELECT ancestor FROM unit_ancestors u WHERE u.id = r.home_ou AND is_root) AS home_ou,
       make_date(year(r.dob), 1, 1) AS dob
FROM resolved r
