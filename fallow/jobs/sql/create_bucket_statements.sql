SELECT DISTINCT library_id, creation AS statement FROM staging_statements
