-- Rows terminated strictly before their hire date.
SELECT EmpID, Employee_Name, DateofHire, DateofTermination,
       CAST(date_diff('day', DateofHire, DateofTermination) AS INTEGER) AS days_employed
FROM employee_roster
WHERE DateofTermination < DateofHire
