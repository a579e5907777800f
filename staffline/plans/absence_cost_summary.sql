-- Absence cost of active employees by trimmed department; exact half-up rounding.
WITH a AS (
  SELECT trim(Department) AS department,
         count(*) AS employee_count,
         sum(Absences) AS abs_sum, count(Absences) AS abs_n,
         sum(CAST(Salary * 100 AS HUGEINT) * Absences) AS cost_cents_days,
         sum(CAST(Salary * 100 AS HUGEINT)) AS payroll_cents,
         sum(Salary) AS payroll
  FROM employee_roster WHERE lower(EmploymentStatus) = 'active'
  GROUP BY trim(Department)
)
SELECT department,
       CAST(employee_count AS BIGINT) AS employee_count,
       CAST(abs_sum AS BIGINT) AS total_absence_days,
       ((20 * abs_sum + abs_n) // (2 * nullif(abs_n, 0))) / 10.0 AS avg_absences_per_employee,
       CAST(((2 * cost_cents_days + 260) // 520) * 0.01 AS DECIMAL(24,2)) AS estimated_absence_cost_usd,
       CAST(payroll AS DECIMAL(20,2)) AS total_payroll_usd,
       ((20000 * cost_cents_days + 260 * payroll_cents) // (520 * nullif(payroll_cents, 0))) / 100.0 AS absence_cost_as_pct_of_payroll
FROM a
ORDER BY estimated_absence_cost_usd DESC
