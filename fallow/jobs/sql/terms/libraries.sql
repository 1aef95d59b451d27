SELECT id AS library_id,
       shortname,
       CASE shortname WHEN 'ROCKVL' THEN 8 ELSE 5 END AS retention_years,
       (TIMESTAMP '2024-02-29 12:00:00' - to_years(retention_years)) AT TIME ZONE 'UTC' AS cutoff
FROM actor_org_unit
