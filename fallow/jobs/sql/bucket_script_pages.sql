SELECT library_id, page, if(page = 1, creation, NULL) AS create_bucket_statement,
       string_agg(addition, chr(10) ORDER BY patron_id) AS insert_user_statements
FROM (SELECT *, ceil(row_number() OVER (PARTITION BY library_id ORDER BY patron_id) / 100)::INTEGER AS page
      FROM staging_statements)
GROUP BY library_id, page, creation
