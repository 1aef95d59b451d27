SELECT patron_id, home_ou, shortname, retention_years FROM candidates WHERE NOT lost_item
