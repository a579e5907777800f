-- Rows hired in 2012.
SELECT Employee_Name, DateofHire FROM employee_roster WHERE year(DateofHire) = 2012
