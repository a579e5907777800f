-- Terminated rows with a termination date, newest first.
SELECT EmpID, trim(Employee_Name) AS employee_name, trim(Department) AS department,
       trim(Position) AS job_title, DateofTermination AS termination_date,
       TermReason AS termination_reason, EmploymentStatus AS status, Salary AS annual_salary,
       CAST(((CAST(Salary * 100 AS HUGEINT) * 2 + 260) // 520) * 0.01 AS DECIMAL(12,2)) AS daily_rate_usd,
       CAST(date_diff('day', DateofHire, DateofTermination) AS INTEGER) AS total_days_employed,
       sign(date_diff('day', DateofHire, DateofTermination))
         * ((20 * abs(date_diff('day', DateofHire, DateofTermination)) + 365) // 730) / 10.0 AS tenure_years
FROM employee_roster
WHERE lower(EmploymentStatus) IN ('voluntarily terminated', 'terminated for cause')
  AND DateofTermination IS NOT NULL
ORDER BY termination_date DESC
