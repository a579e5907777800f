-- Leavers by upper-cased reason and stored status.
SELECT upper(TermReason) AS term_reason, EmploymentStatus, CAST(count(*) AS BIGINT) AS employee_count
FROM employee_roster WHERE DateofTermination IS NOT NULL
GROUP BY upper(TermReason), EmploymentStatus
