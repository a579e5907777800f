-- Every active row carries its department's norm; managers average both.
WITH r AS (
  SELECT ManagerID, Absences, avg(Absences) OVER (PARTITION BY regexp_replace(Department, '^\s+|\s+$', '', 'g')) AS norm
  FROM employee_roster
  WHERE lower(regexp_replace(EmploymentStatus, '^\s+|\s+$', '', 'g')) = 'active' AND Absences IS NOT NULL
)
SELECT ManagerID, count(*) AS team_size, avg(Absences) AS avg_absences, avg(norm) AS expected_absences,
       avg(Absences) / nullif(avg(norm), 0) AS absence_ratio
FROM r WHERE ManagerID IS NOT NULL GROUP BY ManagerID
