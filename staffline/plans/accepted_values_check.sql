-- Values outside the data dictionary, as (column, value, rows).
WITH r AS (
  SELECT * REPLACE (regexp_replace(Sex, '^\s+|\s+$', '', 'g') AS Sex, regexp_replace(MaritalDesc, '^\s+|\s+$', '', 'g') AS MaritalDesc,
    regexp_replace(HispanicLatino, '^\s+|\s+$', '', 'g') AS HispanicLatino, regexp_replace(EmploymentStatus, '^\s+|\s+$', '', 'g') AS EmploymentStatus,
    regexp_replace(Department, '^\s+|\s+$', '', 'g') AS Department, regexp_replace(RecruitmentSource, '^\s+|\s+$', '', 'g') AS RecruitmentSource,
    regexp_replace(PerformanceScore, '^\s+|\s+$', '', 'g') AS PerformanceScore)
  FROM employee_roster
), faults AS (
  SELECT 'Sex' AS column_name, Sex AS value FROM r WHERE Sex NOT IN ('M', 'F')
  UNION ALL SELECT 'MaritalDesc', MaritalDesc FROM r WHERE MaritalDesc NOT IN ('Single', 'Married', 'Divorced', 'Widowed', 'Separated')
  UNION ALL SELECT 'HispanicLatino', HispanicLatino FROM r WHERE HispanicLatino NOT IN ('Yes', 'No')
  UNION ALL SELECT 'EmploymentStatus', EmploymentStatus FROM r
    WHERE EmploymentStatus NOT IN ('Active', 'Voluntarily Terminated', 'Terminated for Cause')
  UNION ALL SELECT 'Department', Department FROM r
    WHERE Department NOT IN ('Production', 'IT/IS', 'Sales', 'Software Engineering', 'Admin Offices', 'Executive Office')
  UNION ALL SELECT 'RecruitmentSource', RecruitmentSource FROM r WHERE RecruitmentSource NOT IN
    ('Indeed', 'LinkedIn', 'Google Search', 'Employee Referral', 'Diversity Job Fair', 'CareerBuilder', 'Website', 'Other')
  UNION ALL SELECT 'PerformanceScore', PerformanceScore FROM r WHERE PerformanceScore NOT IN ('Exceeds', 'Fully Meets', 'Needs Improvement', 'PIP')
  UNION ALL SELECT 'FromDiversityJobFairID', 'out of range' FROM r WHERE FromDiversityJobFairID NOT BETWEEN 0 AND 1
  UNION ALL SELECT 'EngagementSurvey', 'out of range' FROM r WHERE isnan(EngagementSurvey) OR EngagementSurvey NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'EmpSatisfaction', 'out of range' FROM r WHERE EmpSatisfaction NOT BETWEEN 1 AND 5
)
SELECT column_name, value, count(*) AS row_count FROM faults GROUP BY ALL
