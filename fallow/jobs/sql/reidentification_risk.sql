SELECT stage, class_size, count(*) AS classes, class_size * count(*) AS accounts
FROM (SELECT 'before' AS stage, count(*) AS class_size FROM resolved GROUP BY dob, home_ou, profile
      UNION ALL
      SELECT 'after', count(*) FROM coarsened GROUP BY dob, home_ou, profile)
GROUP BY stage, class_size
