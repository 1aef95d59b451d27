WITH spells AS (
    SELECT lead(day) OVER (PARTITION BY usr ORDER BY day) AS next_day,
           ((coalesce(next_day, DATE '2024-02-29') - day) // 365)::INTEGER AS idle_years
    FROM (SELECT DISTINCT usr, day FROM activity WHERE day <= DATE '2024-02-29')
), lengths AS (
    SELECT idle_years,
           (SELECT count(*) FROM spells longer WHERE longer.idle_years >= s.idle_years) AS at_risk,
           returned
    FROM (SELECT idle_years, count(next_day) AS returned FROM spells GROUP BY idle_years) s
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY idle_years) AS still_idle FROM lengths
