-- Model features and label per roster row; category codes in code-point order, NULL as 'nan'.
WITH v AS (SELECT * FROM /*DASHBOARD_VIEW*/ dv),
codes AS (
  SELECT col, val, CAST(row_number() OVER (PARTITION BY col ORDER BY val) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'Department' AS col, coalesce(Department, 'nan') AS val FROM v
        UNION SELECT DISTINCT 'Sex', coalesce(Sex, 'nan') FROM v
        UNION SELECT DISTINCT 'MaritalDesc', coalesce(MaritalDesc, 'nan') FROM v
        UNION SELECT DISTINCT 'RecruitmentSource', coalesce(RecruitmentSource, 'nan') FROM v) d
)
SELECT CAST(v.EmpID AS BIGINT) AS EmpID,
       coalesce(CAST(v.Salary AS DOUBLE), 0.0) AS Salary,
       coalesce(v.tenure_years, 0.0) AS TenureYears,
       coalesce(v.EngagementSurvey, 0.0) AS EngagementSurvey,
       coalesce(CAST(v.EmpSatisfaction AS DOUBLE), 0.0) AS EmpSatisfaction,
       coalesce(CAST(v.Absences AS DOUBLE), 0.0) AS Absences,
       coalesce(CAST(v.DaysLateLast30 AS DOUBLE), 0.0) AS DaysLateLast30,
       coalesce(CAST(v.SpecialProjectsCount AS DOUBLE), 0.0) AS SpecialProjectsCount,
       CAST((SELECT code FROM codes WHERE col = 'Department' AND val = coalesce(v.Department, 'nan')) AS DOUBLE) AS Department_enc,
       CAST((SELECT code FROM codes WHERE col = 'Sex' AND val = coalesce(v.Sex, 'nan')) AS DOUBLE) AS Sex_enc,
       CAST(CASE v.PerformanceScore WHEN 'PIP' THEN 0 WHEN 'Needs Improvement' THEN 1
            WHEN 'Fully Meets' THEN 2 WHEN 'Exceeds' THEN 3 ELSE 1 END AS DOUBLE) AS PerfOrdinal,
       CAST((SELECT code FROM codes WHERE col = 'MaritalDesc' AND val = coalesce(v.MaritalDesc, 'nan')) AS DOUBLE) AS MaritalDesc_enc,
       CAST((SELECT code FROM codes WHERE col = 'RecruitmentSource' AND val = coalesce(v.RecruitmentSource, 'nan')) AS DOUBLE) AS RecruitmentSource_enc,
       coalesce(CAST(v.FromDiversityJobFairID AS DOUBLE), 0.0) AS FromDiversityJobFairID,
       CAST(v.is_terminated AS INTEGER) AS IsTerminated
FROM v
