SELECT DISTINCT 1 AS phase, library_id AS subject_id, library_id, creation AS statement
FROM staging_statements WHERE creation IS NOT NULL
UNION ALL
SELECT 2, patron_id, library_id, addition FROM staging_statements WHERE addition IS NOT NULL
