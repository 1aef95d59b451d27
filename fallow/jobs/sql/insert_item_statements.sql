SELECT library_id, patron_id, addition AS statement FROM staging_statements
