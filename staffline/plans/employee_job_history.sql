-- Periods of equal department, position, salary and status per employee.
WITH t AS (
  SELECT EmpID, extracted_at, regexp_replace(Department, '^\s+|\s+$', '', 'g') AS department,
         regexp_replace(Position, '^\s+|\s+$', '', 'g') AS position, Salary AS salary,
         regexp_replace(EmploymentStatus, '^\s+|\s+$', '', 'g') AS employment_status
  FROM /*TYPED_EXTRACT*/ te WHERE len(bad_columns) = 0 AND EmpID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY EmpID, extracted_at ORDER BY source_file DESC, line_number DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR department IS DISTINCT FROM lag(department) OVER w OR position IS DISTINCT FROM lag(position) OVER w
            OR salary IS DISTINCT FROM lag(salary) OVER w OR employment_status IS DISTINCT FROM lag(employment_status) OVER w AS starts
  FROM t WINDOW w AS (PARTITION BY EmpID ORDER BY extracted_at)
)
SELECT EmpID, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY EmpID ORDER BY extracted_at) AS valid_to,
       department, position, salary, employment_status
FROM marked WHERE starts
