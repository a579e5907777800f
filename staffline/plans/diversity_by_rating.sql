-- Rows by hiring channel label and rating.
SELECT hire_label, PerformanceScore AS rating, CAST(count(*) AS BIGINT) AS employees
FROM (SELECT *, CASE FromDiversityJobFairID WHEN 0 THEN 'Standard Hire'
                     WHEN 1 THEN 'Diversity Hire' END AS hire_label
      FROM /*DASHBOARD_VIEW*/ v) t
WHERE hire_label IS NOT NULL AND PerformanceScore IS NOT NULL
GROUP BY hire_label, PerformanceScore
