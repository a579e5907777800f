-- One-row health summary of the roster.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE lower(EmploymentStatus) = 'active') AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE EmploymentStatus IS NOT NULL AND lower(EmploymentStatus) <> 'active') AS BIGINT) AS terminated_count,
       CAST(count(*) FILTER (WHERE Salary IS NULL) AS BIGINT) AS missing_salary,
       CAST(count(*) FILTER (WHERE Department IS NULL) AS BIGINT) AS missing_department,
       CAST(count(*) FILTER (WHERE ManagerID IS NULL) AS BIGINT) AS missing_manager_id,
       CAST(((2 * sum(CAST(Salary * 100 AS HUGEINT)) + count(Salary)) // (2 * count(Salary))) * 0.01 AS DECIMAL(14,2)) AS avg_salary,
       min(DateofHire) AS first_hire_date,
       max(DateofHire) AS last_hire_date,
       CAST(count(DISTINCT Department) AS BIGINT) AS distinct_departments,
       CAST(count(DISTINCT RecruitmentSource) AS BIGINT) AS distinct_sources
FROM employee_roster
