SELECT count(*) FILTER (status = 'purged') AS total_purged,
       count(*) FILTER (status IN ('shared_address', 'referenced')) AS total_blocked,
       count(*) FILTER (status = 'missing') AS total_missing
FROM outcomes
