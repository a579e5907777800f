-- Headline cards over the whole dashboard view.
SELECT CAST(count(*) AS BIGINT) AS employees,
       CAST(count(DISTINCT Department) AS BIGINT) AS departments,
       CAST(count(*) FILTER (WHERE EmploymentStatus = 'Active') AS BIGINT) AS active_count,
       100.0 * count(*) FILTER (WHERE EmploymentStatus = 'Active') / nullif(count(*), 0) AS active_share_pct,
       coalesce(100.0 * sum(is_terminated) / nullif(count(*), 0), 0.0) AS attrition_rate_pct,
       avg(CAST(Salary AS DOUBLE)) AS avg_salary,
       avg(EngagementSurvey) AS avg_engagement,
       avg(tenure_years) AS avg_tenure_years
FROM /*DASHBOARD_VIEW*/ v
