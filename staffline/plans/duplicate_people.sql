-- Compares every two employees with the same birth date and follows the links step by step.
WITH RECURSIVE people AS (
  SELECT DISTINCT EmpID, DOB, regexp_replace(lower(strip_accents(Employee_Name)), '[^\p{L}\p{N}]', '', 'g') AS name
  FROM employee_roster WHERE DOB IS NOT NULL AND regexp_matches(Employee_Name, '[\p{L}\p{N}]')
), links AS (
  SELECT DISTINCT a.EmpID AS a, b.EmpID AS b
  FROM people a JOIN people b ON a.DOB = b.DOB AND levenshtein(a.name, b.name) <= 1
), reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), persons AS (
  SELECT a AS EmpID, min(b) AS person_id, count(*) AS id_count,
         count(*) FILTER (b IN (SELECT EmpID FROM employee_roster WHERE lower(trim(EmploymentStatus)) = 'active')) AS active_ids
  FROM reached GROUP BY a
)
SELECT * FROM persons WHERE id_count > 1
