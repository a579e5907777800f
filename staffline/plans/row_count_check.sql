-- Loaded rows against the distinct EmpID count.
SELECT 'row_count' AS check_name,
       CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(count(DISTINCT EmpID) AS BIGINT) AS expected_rows,
       CAST(count(*) - count(DISTINCT EmpID) AS BIGINT) AS difference,
       CASE WHEN count(*) = count(DISTINCT EmpID) THEN 'PASS' ELSE 'FAIL' END AS result
FROM employee_roster
