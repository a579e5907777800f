-- Count and share per non-NULL status.
SELECT EmploymentStatus AS status, CAST(count(*) AS BIGINT) AS employees,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM /*DASHBOARD_VIEW*/ v WHERE EmploymentStatus IS NOT NULL GROUP BY EmploymentStatus
