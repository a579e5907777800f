-- Roster with every EmpID seen in the typed extract replaced by its latest record.
WITH latest AS (
  SELECT * EXCLUDE (source_file, line_number, extracted_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY EmpID
                                 ORDER BY extracted_at DESC, source_file DESC, line_number DESC) AS rn
    FROM /*INGESTED_EXTRACT*/ ie WHERE EmpID IS NOT NULL) x
  WHERE rn = 1
)
SELECT * FROM employee_roster WHERE EmpID NOT IN (SELECT EmpID FROM latest)
UNION ALL
SELECT * FROM latest
