-- Salaries beyond three population standard deviations of the mean.
WITH st AS (
  SELECT avg(CAST(Salary AS DOUBLE)) AS m,
         stddev_pop(CAST(Salary AS DOUBLE)) AS s,
         ((2 * sum(CAST(Salary * 100 AS HUGEINT)) + count(Salary)) // (2 * count(Salary))) / 100.0 AS m2
  FROM employee_roster
)
SELECT EmpID, Employee_Name, Department, Salary,
       CAST(st.m2 AS DOUBLE) AS avg_salary,
       round(abs(CAST(Salary AS DOUBLE) - st.m) / st.s, 2) AS z_score
FROM employee_roster, st
WHERE st.s > 0 AND abs(CAST(Salary AS DOUBLE) - st.m) > 3 * st.s
