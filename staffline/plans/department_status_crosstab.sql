-- Department by status counts, every pairing of seen values.
WITH r AS (SELECT trim(Department) AS department, trim(EmploymentStatus) AS status
           FROM employee_roster WHERE Department IS NOT NULL AND EmploymentStatus IS NOT NULL)
SELECT d.department, s.status,
       CAST((SELECT count(*) FROM r WHERE r.department = d.department AND r.status = s.status) AS BIGINT) AS employees
FROM (SELECT DISTINCT department FROM r) d, (SELECT DISTINCT status FROM r) s
