SELECT library_id, creation AS create_bucket_statement,
       string_agg(addition, chr(10) ORDER BY patron_id) AS insert_user_statements
FROM staging_statements
GROUP BY library_id, creation
