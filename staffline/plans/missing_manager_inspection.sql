-- Lines naming a manager that some line gives no id.
SELECT source_file, line_number, EmpID, ManagerName, ManagerID
FROM employee_extract
WHERE ManagerName IN (SELECT ManagerName FROM employee_extract
                      WHERE ManagerID IS NULL AND ManagerName IS NOT NULL)
