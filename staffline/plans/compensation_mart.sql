-- Compensation mart: pay by department, gender, title and status, with
-- outliers measured against the whole department (leavers included).
WITH s AS (SELECT * FROM /*STAGED_EMPLOYEES*/ stg),
d AS (
  SELECT department,
         avg(CAST(annual_salary AS DOUBLE)) AS d_m,
         stddev_pop(CAST(annual_salary AS DOUBLE)) AS d_s
  FROM s WHERE department IS NOT NULL GROUP BY department
)
SELECT s.department, s.gender, s.job_title, s.employment_status,
       CAST(count(*) AS BIGINT) AS headcount,
       CAST((2 * sum(CAST(annual_salary * 100 AS HUGEINT)) + 100 * count(annual_salary)) // (200 * nullif(count(annual_salary), 0)) AS DECIMAL(20,0)) AS avg_annual_salary,
       CAST(round(min(annual_salary), 0) AS DECIMAL(20,0)) AS min_salary,
       CAST(round(max(annual_salary), 0) AS DECIMAL(20,0)) AS max_salary,
       round(stddev_pop(CAST(annual_salary AS DOUBLE)), 0) AS salary_std_dev,
       CAST(round(sum(monthly_salary), 0) AS DECIMAL(24,0)) AS total_monthly_payroll,
       CAST(round(sum(annual_salary), 0) AS DECIMAL(24,0)) AS total_annual_payroll,
       CAST(round(sum(absence_cost_usd), 0) AS DECIMAL(24,0)) AS total_absence_cost_usd,
       CAST(round(sum(annual_salary) + sum(absence_cost_usd), 0) AS DECIMAL(24,0)) AS total_adjusted_payroll_cost,
       CAST(count(*) FILTER (WHERE abs(CAST(annual_salary AS DOUBLE) - d.d_m) > 2 * d.d_s) AS BIGINT) AS outlier_salary_count,
       ((200 * sum(performance_rank) + count(performance_rank)) // (2 * nullif(count(performance_rank), 0))) / 100.0 AS avg_performance_rank,
       CAST(count(*) FILTER (WHERE lower(performance_score) = 'exceeds') AS BIGINT) AS exceeds_count
FROM s JOIN d ON s.department = d.department
GROUP BY s.department, s.gender, s.job_title, s.employment_status
