-- Mean salary of actives by department and gender.
SELECT Department AS department, Sex AS gender, avg(CAST(Salary AS DOUBLE)) AS avg_salary
FROM /*DASHBOARD_VIEW*/ v
WHERE EmploymentStatus = 'Active' AND Department IS NOT NULL AND Sex IS NOT NULL
GROUP BY Department, Sex
