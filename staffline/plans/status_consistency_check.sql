-- Row counts per stored status and consistency verdict.
SELECT EmploymentStatus, verdict, CAST(count(*) AS BIGINT) AS row_count
FROM (
  SELECT EmploymentStatus,
         CASE WHEN lower(EmploymentStatus) = 'active' AND DateofTermination IS NOT NULL
                THEN 'FAIL — Active employee has termination date'
              WHEN EmploymentStatus IS NOT NULL AND lower(EmploymentStatus) <> 'active'
                   AND DateofTermination IS NULL
                THEN 'FAIL — Terminated employee missing termination date'
              ELSE 'PASS' END AS verdict
  FROM employee_roster
) t
GROUP BY EmploymentStatus, verdict
