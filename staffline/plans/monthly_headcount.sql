-- Counts every department's rows anew for each month.
WITH r AS (
  SELECT regexp_replace(Department, '^\s+|\s+$', '', 'g') AS department, DateofHire AS hired, DateofTermination AS gone
  FROM employee_roster WHERE DateofHire IS NOT NULL AND (DateofTermination IS NULL OR DateofTermination >= DateofHire)
), months AS (
  SELECT department, unnest(generate_series(date_trunc('month', min(hired)), TIMESTAMP '2019-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM r GROUP BY department
), counted AS (
  SELECT m.department, m.month,
         count(*) FILTER (hired < m.month AND (gone IS NULL OR gone >= m.month)) AS opening_headcount,
         count(*) FILTER (date_trunc('month', hired) = m.month) AS joiners,
         count(*) FILTER (date_trunc('month', gone) = m.month) AS leavers,
         count(*) FILTER (hired < m.month + INTERVAL 1 MONTH AND (gone IS NULL OR gone >= m.month + INTERVAL 1 MONTH)) AS closing_headcount
  FROM months m JOIN r ON r.department IS NOT DISTINCT FROM m.department GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER y = 12 THEN 100 * sum(leavers) OVER y / nullif(avg(closing_headcount) OVER y, 0) END AS turnover_12m_pct
FROM counted WINDOW y AS (PARTITION BY department ORDER BY month ROWS 11 PRECEDING)
