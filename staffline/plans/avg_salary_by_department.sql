-- Unrounded mean salary per department as stored.
SELECT Department, avg(CAST(Salary AS DOUBLE)) AS avg_salary
FROM employee_roster GROUP BY Department ORDER BY avg_salary DESC
