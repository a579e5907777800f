-- Rows on one of their department's three highest distinct salaries.
SELECT Department, EmpID, Employee_Name, Sex, MaritalDesc, Position, Salary
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY Department ORDER BY Salary DESC NULLS LAST) AS rnk
  FROM employee_roster
) t WHERE rnk <= 3
