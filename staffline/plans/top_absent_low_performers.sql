-- The five active low performers with the most absences.
SELECT EmpID, Employee_Name, Absences FROM employee_roster
WHERE lower(EmploymentStatus) = 'active' AND lower(PerformanceScore) IN ('needs improvement', 'pip')
ORDER BY Absences DESC NULLS LAST, EmpID ASC, Employee_Name ASC NULLS LAST
LIMIT 5
