SELECT id, id || '-PURGED-2024-02-29 12:00:00+00' AS usrname, profile, home_ou, dob,
       (SELECT min(id) FROM linked_record WHERE source_table = 'config_identification_type') AS ident_type
FROM coarsened
