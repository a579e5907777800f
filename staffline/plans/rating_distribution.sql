-- Count and share of each listed rating present.
SELECT PerformanceScore AS rating,
       CAST(CASE PerformanceScore WHEN 'Exceeds' THEN 1 WHEN 'Fully Meets' THEN 2
            WHEN 'Needs Improvement' THEN 3 WHEN 'PIP' THEN 4 END AS INTEGER) AS sort_order,
       CAST(count(*) AS BIGINT) AS employees,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM /*DASHBOARD_VIEW*/ v
WHERE PerformanceScore IN ('Exceeds', 'Fully Meets', 'Needs Improvement', 'PIP')
GROUP BY PerformanceScore ORDER BY sort_order
