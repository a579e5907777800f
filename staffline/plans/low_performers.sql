-- Rows rated Needs Improvement or PIP, any status.
SELECT EmpID, Employee_Name, PerformanceScore FROM employee_roster
WHERE lower(PerformanceScore) IN ('needs improvement', 'pip')
