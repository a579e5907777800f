-- Rows with both survey scores, for the scatter view.
SELECT EmpID, EngagementSurvey, EmpSatisfaction, PerformanceScore,
       CAST(CASE PerformanceScore WHEN 'Exceeds' THEN 4 WHEN 'Fully Meets' THEN 3
            WHEN 'Needs Improvement' THEN 2 WHEN 'PIP' THEN 1 END AS INTEGER) AS perf_rank,
       Department, Salary
FROM /*DASHBOARD_VIEW*/ v WHERE EngagementSurvey IS NOT NULL AND EmpSatisfaction IS NOT NULL
