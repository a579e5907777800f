-- NULL counts of the fields reporting depends on.
SELECT CAST(count(*) FILTER (WHERE EmpID IS NULL) AS BIGINT) AS null_emp_id,
       CAST(count(*) FILTER (WHERE Employee_Name IS NULL) AS BIGINT) AS null_employee_name,
       CAST(count(*) FILTER (WHERE Department IS NULL) AS BIGINT) AS null_department,
       CAST(count(*) FILTER (WHERE Salary IS NULL) AS BIGINT) AS null_salary,
       CAST(count(*) FILTER (WHERE EmploymentStatus IS NULL) AS BIGINT) AS null_employment_status,
       CAST(count(*) FILTER (WHERE DateofHire IS NULL) AS BIGINT) AS null_hire_date,
       CAST(count(*) FILTER (WHERE PerformanceScore IS NULL) AS BIGINT) AS null_performance_score,
       CAST(count(*) FILTER (WHERE ManagerID IS NULL) AS BIGINT) AS null_manager_id,
       CAST(count(*) FILTER (WHERE RecruitmentSource IS NULL) AS BIGINT) AS null_recruitment_source
FROM employee_roster
