SELECT mine.user_id, mine.address_id, count(*) AS other_accounts,
       count(*) FILTER (theirs.user_id IN (FROM targets)) AS other_targets,
       min(theirs.user_id) AS first_other
FROM address_uses mine
JOIN address_uses theirs ON theirs.address_id = mine.address_id AND theirs.user_id <> mine.user_id
WHERE mine.user_id IN (FROM targets)
GROUP BY mine.user_id, mine.address_id
