-- Rows hired after 2019-07-01.
SELECT EmpID, Employee_Name, DateofHire
FROM employee_roster WHERE DateofHire > DATE '2019-07-01'
