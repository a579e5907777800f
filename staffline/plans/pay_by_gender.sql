-- Active headcount and mean annual and monthly pay by trimmed gender.
SELECT trim(Sex) AS gender,
       CAST(count(*) AS BIGINT) AS total_active_headcount,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + count(Salary)) // (2 * nullif(count(Salary), 0))) * 0.01 AS DECIMAL(14,2)) AS avg_annual_salary,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + 12 * count(Salary)) // (24 * nullif(count(Salary), 0))) * 0.01 AS DECIMAL(14,2)) AS avg_monthly_salary
FROM employee_roster WHERE lower(EmploymentStatus) = 'active'
GROUP BY trim(Sex)
ORDER BY avg_annual_salary DESC
