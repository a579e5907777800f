-- Payroll register of active employees by trimmed department; cents rounded half up exactly.
SELECT trim(Department) AS department,
       CAST(count(*) AS BIGINT) AS active_headcount,
       CAST(sum(Salary) AS DECIMAL(20,2)) AS total_annual_payroll_usd,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + 12) // 24) * 0.01 AS DECIMAL(20,2)) AS total_monthly_payroll_usd,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + count(Salary)) // (2 * nullif(count(Salary), 0))) * 0.01 AS DECIMAL(14,2)) AS avg_annual_salary,
       min(Salary) AS min_salary,
       max(Salary) AS max_salary
FROM employee_roster WHERE lower(EmploymentStatus) = 'active'
GROUP BY trim(Department)
ORDER BY total_annual_payroll_usd DESC
