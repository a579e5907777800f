-- EmpIDs held by more than one roster row.
SELECT EmpID, CAST(count(*) AS BIGINT) AS occurrences
FROM employee_roster GROUP BY EmpID HAVING count(*) > 1
