-- Male minus female mean salary over all rows.
WITH a AS (
  SELECT avg(CASE WHEN trim(Sex) = 'M' THEN CAST(Salary AS DOUBLE) END) AS male_avg_salary,
         avg(CASE WHEN trim(Sex) = 'F' THEN CAST(Salary AS DOUBLE) END) AS female_avg_salary
  FROM employee_roster
)
SELECT male_avg_salary, female_avg_salary, male_avg_salary - female_avg_salary AS pay_gap,
       100 * (male_avg_salary - female_avg_salary) / female_avg_salary AS pay_gap_pct
FROM a
