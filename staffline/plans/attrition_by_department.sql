-- Attrition per department of the dashboard view.
SELECT Department AS department, CAST(count(*) AS BIGINT) AS total,
       CAST(sum(is_terminated) AS BIGINT) AS terminated,
       100.0 * sum(is_terminated) / count(*) AS attrition_rate_pct
FROM /*DASHBOARD_VIEW*/ v WHERE Department IS NOT NULL
GROUP BY Department ORDER BY attrition_rate_pct
