SELECT patron_id, home_ou, profile, depth
FROM assessed JOIN group_ancestors g ON g.id = profile AND g.ancestor = 2
WHERE flagged AND unmarked AND dormant AND NOT in_patron_group
