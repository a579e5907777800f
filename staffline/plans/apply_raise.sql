-- A 10% raise for every active employee.
SELECT EmpID, Department, Salary, true AS in_target, CAST(Salary AS DOUBLE) * 1.1 AS new_salary
FROM /*DASHBOARD_VIEW*/ v WHERE EmploymentStatus = 'Active'
