-- Person by person: each woman against the mean of the men with equal service.
WITH r AS (
  SELECT regexp_replace(Department, '^\s+|\s+$', '', 'g') AS department, regexp_replace(Position, '^\s+|\s+$', '', 'g') AS job_title,
         upper(regexp_replace(Sex, '^\s+|\s+$', '', 'g')) AS sex, CAST(Salary AS DOUBLE) AS salary,
         floor((DATE '2019-07-01' - DateofHire) / 365.0) AS service
  FROM employee_roster
  WHERE lower(regexp_replace(EmploymentStatus, '^\s+|\s+$', '', 'g')) = 'active' AND Salary IS NOT NULL
    AND Department IS NOT NULL AND Position IS NOT NULL AND DateofHire IS NOT NULL
), compared AS (
  SELECT w.department, w.job_title, count(*) AS n, 100 * sum(m.salary - w.salary) / nullif(sum(w.salary), 0) AS gap
  FROM r w JOIN (SELECT department, job_title, service, avg(salary) AS salary FROM r WHERE sex = 'M' GROUP BY ALL) m
    USING (department, job_title, service)
  WHERE w.sex = 'F' GROUP BY ALL
), roles AS (
  SELECT department, job_title, count(*) FILTER (sex = 'F') AS women, count(*) FILTER (sex = 'M') AS men,
         avg(salary) FILTER (sex = 'F') AS w, avg(salary) FILTER (sex = 'M') AS m
  FROM r WHERE sex IN ('F', 'M') GROUP BY ALL
)
SELECT department, job_title, women, men, coalesce(n, 0) AS compared_women, round(100 * (m - w) / nullif(w, 0), 2) AS raw_gap_pct,
       round(gap, 2) AS controlled_gap_pct, coalesce(gap > 5, false) AS review
FROM roles LEFT JOIN compared USING (department, job_title)
