-- One verdict per data check, as of 2019-07-01, expecting the distinct EmpID count.
WITH st AS (
  SELECT avg(CAST(Salary AS DOUBLE)) AS m, stddev_pop(CAST(Salary AS DOUBLE)) AS s
  FROM employee_roster
),
c AS (
  SELECT 'row_count' AS check_name,
         abs(count(*) - count(DISTINCT EmpID)) AS failing_rows FROM employee_roster
  UNION ALL
  SELECT 'duplicate_keys', count(*) FROM (
    SELECT EmpID FROM employee_roster GROUP BY EmpID HAVING count(*) > 1) d
  UNION ALL
  SELECT 'critical_nulls', count(*) FROM employee_roster
  WHERE EmpID IS NULL OR Employee_Name IS NULL OR Department IS NULL OR Salary IS NULL
     OR EmploymentStatus IS NULL OR DateofHire IS NULL OR PerformanceScore IS NULL
     OR ManagerID IS NULL OR RecruitmentSource IS NULL
  UNION ALL
  SELECT 'date_order', count(*) FROM employee_roster WHERE DateofTermination < DateofHire
  UNION ALL
  SELECT 'future_hires', count(*) FROM employee_roster WHERE DateofHire > DATE '2019-07-01'
  UNION ALL
  SELECT 'salary_outliers', count(*) FROM employee_roster, st
  WHERE st.s > 0 AND abs(CAST(Salary AS DOUBLE) - st.m) > 3 * st.s
  UNION ALL
  SELECT 'orphan_managers', count(*) FROM employee_roster r
  WHERE r.ManagerID IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM employee_roster e WHERE e.EmpID = r.ManagerID)
  UNION ALL
  SELECT 'status_consistency', count(*) FROM employee_roster
  WHERE (lower(EmploymentStatus) = 'active' AND DateofTermination IS NOT NULL)
     OR (EmploymentStatus IS NOT NULL AND lower(EmploymentStatus) <> 'active' AND DateofTermination IS NULL)
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'PASS'
            WHEN check_name = 'salary_outliers' THEN 'REVIEW' ELSE 'FAIL' END AS verdict
FROM c
