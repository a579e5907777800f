-- Describe every roster column: numbers and dates (as days since 1970-01-01), and text.
WITH m AS (
  
SELECT 0 AS pos, 'EmpID' AS column_name, 'number' AS kind, CAST(EmpID AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 4 AS pos, 'DeptID' AS column_name, 'number' AS kind, CAST(DeptID AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 5 AS pos, 'FromDiversityJobFairID' AS column_name, 'number' AS kind, CAST(FromDiversityJobFairID AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 6 AS pos, 'Salary' AS column_name, 'number' AS kind, CAST(Salary AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 20 AS pos, 'ManagerID' AS column_name, 'number' AS kind, CAST(ManagerID AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 23 AS pos, 'EngagementSurvey' AS column_name, 'number' AS kind, CASE WHEN isnan(CAST(EngagementSurvey AS DOUBLE)) THEN NULL ELSE CAST(EngagementSurvey AS DOUBLE) END AS x FROM employee_roster
  UNION ALL SELECT 24 AS pos, 'EmpSatisfaction' AS column_name, 'number' AS kind, CAST(EmpSatisfaction AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 25 AS pos, 'SpecialProjectsCount' AS column_name, 'number' AS kind, CAST(SpecialProjectsCount AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 27 AS pos, 'DaysLateLast30' AS column_name, 'number' AS kind, CAST(DaysLateLast30 AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 28 AS pos, 'Absences' AS column_name, 'number' AS kind, CAST(Absences AS DOUBLE) AS x FROM employee_roster
  UNION ALL SELECT 10, 'DOB', 'date', CAST(date_diff('day', DATE '1970-01-01', DOB) AS DOUBLE) FROM employee_roster
  UNION ALL SELECT 14, 'DateofHire', 'date', CAST(date_diff('day', DATE '1970-01-01', DateofHire) AS DOUBLE) FROM employee_roster
  UNION ALL SELECT 15, 'DateofTermination', 'date', CAST(date_diff('day', DATE '1970-01-01', DateofTermination) AS DOUBLE) FROM employee_roster
  UNION ALL SELECT 26, 'LastPerformanceReview_Date', 'date', CAST(date_diff('day', DATE '1970-01-01', LastPerformanceReview_Date) AS DOUBLE) FROM employee_roster
),
t AS (
  
SELECT 1 AS pos, 'Employee_Name' AS column_name, Employee_Name AS v FROM employee_roster
  UNION ALL SELECT 2 AS pos, 'Sex' AS column_name, Sex AS v FROM employee_roster
  UNION ALL SELECT 3 AS pos, 'MaritalDesc' AS column_name, MaritalDesc AS v FROM employee_roster
  UNION ALL SELECT 7 AS pos, 'Position' AS column_name, Position AS v FROM employee_roster
  UNION ALL SELECT 8 AS pos, 'State' AS column_name, State AS v FROM employee_roster
  UNION ALL SELECT 9 AS pos, 'Zip' AS column_name, Zip AS v FROM employee_roster
  UNION ALL SELECT 11 AS pos, 'CitizenDesc' AS column_name, CitizenDesc AS v FROM employee_roster
  UNION ALL SELECT 12 AS pos, 'HispanicLatino' AS column_name, HispanicLatino AS v FROM employee_roster
  UNION ALL SELECT 13 AS pos, 'RaceDesc' AS column_name, RaceDesc AS v FROM employee_roster
  UNION ALL SELECT 16 AS pos, 'TermReason' AS column_name, TermReason AS v FROM employee_roster
  UNION ALL SELECT 17 AS pos, 'EmploymentStatus' AS column_name, EmploymentStatus AS v FROM employee_roster
  UNION ALL SELECT 18 AS pos, 'Department' AS column_name, Department AS v FROM employee_roster
  UNION ALL SELECT 19 AS pos, 'ManagerName' AS column_name, ManagerName AS v FROM employee_roster
  UNION ALL SELECT 21 AS pos, 'RecruitmentSource' AS column_name, RecruitmentSource AS v FROM employee_roster
  UNION ALL SELECT 22 AS pos, 'PerformanceScore' AS column_name, PerformanceScore AS v FROM employee_roster
),
mnum AS (
  SELECT pos, column_name, kind, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
         CASE WHEN kind = 'number' THEN stddev_samp(x) END AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3, max(x) AS max,
         CAST(NULL AS BIGINT) AS distinct_count, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_freq
  FROM m GROUP BY pos, column_name, kind
),
tc AS (SELECT pos, column_name, v, count(*) AS w FROM t WHERE v IS NOT NULL GROUP BY pos, column_name, v),
tnames AS (SELECT DISTINCT pos, column_name FROM t),
ttop AS (
  SELECT pos, v AS top, w AS top_freq FROM (
    SELECT *, row_number() OVER (PARTITION BY pos ORDER BY w DESC, v ASC) AS rn FROM tc) z WHERE rn = 1
),
tagg AS (SELECT pos, sum(w) AS count, count(*) AS distinct_count FROM tc GROUP BY pos),
ttxt AS (
  SELECT n.pos, n.column_name, 'text' AS kind, CAST(coalesce(a.count, 0) AS BIGINT) AS count,
         CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
         CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3,
         CAST(NULL AS DOUBLE) AS max, CAST(coalesce(a.distinct_count, 0) AS BIGINT) AS distinct_count,
         p.top, CAST(p.top_freq AS BIGINT) AS top_freq
  FROM tnames n LEFT JOIN tagg a ON a.pos = n.pos LEFT JOIN ttop p ON p.pos = n.pos
)
SELECT column_name, kind, count, mean, std, min, q1, median, q3, max, distinct_count, top, top_freq
FROM (SELECT * FROM mnum UNION ALL SELECT * FROM ttxt) u ORDER BY pos
