-- Percent rated Exceeds per source.
SELECT RecruitmentSource AS source,
       100.0 * count(*) FILTER (WHERE PerformanceScore = 'Exceeds') / count(*) AS exceeds_rate_pct
FROM /*DASHBOARD_VIEW*/ v WHERE RecruitmentSource IS NOT NULL
GROUP BY RecruitmentSource ORDER BY exceeds_rate_pct
