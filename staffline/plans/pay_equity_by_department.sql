-- Active pay by trimmed department and gender.
SELECT trim(Department) AS department, trim(Sex) AS gender,
       CAST(count(*) AS BIGINT) AS headcount,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + count(Salary)) // (2 * nullif(count(Salary), 0))) * 0.01 AS DECIMAL(14,2)) AS avg_salary,
       min(Salary) AS min_salary, max(Salary) AS max_salary
FROM employee_roster WHERE lower(EmploymentStatus) = 'active'
GROUP BY trim(Department), trim(Sex)
ORDER BY department, avg_salary DESC
