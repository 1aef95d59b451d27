SELECT * FROM candidates WHERE dormant
