-- Rows hired through a diversity job fair.
SELECT CAST(count(*) FILTER (WHERE FromDiversityJobFairID = 1) AS BIGINT) AS diversity_hires
FROM employee_roster
