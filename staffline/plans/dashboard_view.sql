-- Dashboard view: five category columns stripped of outer white space,
-- leaver flag (status not exactly 'Active') and tenure as of 2019-07-01.
SELECT * REPLACE (
         regexp_replace(Department, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS Department,
         regexp_replace(Sex, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS Sex,
         regexp_replace(PerformanceScore, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS PerformanceScore,
         regexp_replace(RecruitmentSource, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS RecruitmentSource,
         regexp_replace(EmploymentStatus, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS EmploymentStatus,
         CASE WHEN isnan(EngagementSurvey) THEN NULL ELSE EngagementSurvey END AS EngagementSurvey),
       CASE WHEN regexp_replace(EmploymentStatus, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = 'Active'
            THEN 0 ELSE 1 END AS is_terminated,
       date_diff('day', DateofHire, coalesce(DateofTermination, DATE '2019-07-01')) / 365.0 AS tenure_years
FROM employee_roster
