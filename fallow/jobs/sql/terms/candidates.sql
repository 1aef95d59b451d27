SELECT * FROM assessed WHERE flagged AND unmarked AND in_patron_group
