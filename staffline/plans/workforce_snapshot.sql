-- One-row workforce snapshot as of 2019-07-01.
WITH r AS (
  SELECT *, coalesce(lower(EmploymentStatus) = 'active', false) AS is_active,
         CASE WHEN coalesce(lower(EmploymentStatus) = 'active', false)
              THEN date_diff('day', DateofHire, DATE '2019-07-01') / 365.0 END AS tenure
  FROM employee_roster
)
SELECT CAST(count(*) AS BIGINT) AS total_employees,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active_count,
       CAST(count(*) FILTER (WHERE NOT is_active) AS BIGINT) AS terminated_count,
       100.0 * count(*) FILTER (WHERE is_active) / count(*) AS active_share_pct,
       100.0 * count(*) FILTER (WHERE NOT is_active) / count(*) AS attrition_rate_pct,
       avg(CAST(Salary AS DOUBLE)) AS avg_salary,
       avg(CASE WHEN isnan(EngagementSurvey) THEN NULL ELSE EngagementSurvey END) AS avg_engagement,
       avg(EmpSatisfaction) AS avg_satisfaction,
       min(DateofHire) AS first_hire_date,
       max(DateofHire) AS last_hire_date,
       CAST(count(DISTINCT trim(Department)) AS BIGINT) AS department_count,
       avg(tenure) AS avg_active_tenure_years,
       quantile_cont(tenure, 0.5) AS median_active_tenure_years,
       min(tenure) AS min_active_tenure_years,
       max(tenure) AS max_active_tenure_years
FROM r
