-- Rows whose manager id matches no employee.
SELECT r.EmpID, r.Employee_Name, r.ManagerID, r.ManagerName
FROM employee_roster r
WHERE r.ManagerID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employee_roster e WHERE e.EmpID = r.ManagerID)
