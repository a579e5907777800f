-- Headcount by race, by sex and by performance score.
SELECT 'RaceDesc' AS attribute, RaceDesc AS value, CAST(count(*) AS BIGINT) AS headcount
FROM employee_roster GROUP BY RaceDesc
UNION ALL
SELECT 'Sex', Sex, count(*) FROM employee_roster GROUP BY Sex
UNION ALL
SELECT 'PerformanceScore', PerformanceScore, count(*) FROM employee_roster GROUP BY PerformanceScore
