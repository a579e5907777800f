-- Follow every employee's managers one by one until there is none or one comes again.
WITH RECURSIVE ids AS (SELECT DISTINCT EmpID FROM employee_roster),
line AS (
  SELECT EmpID, min(ManagerID) AS manager FROM employee_roster
  WHERE ManagerID <> EmpID AND ManagerID IN (SELECT EmpID FROM ids) GROUP BY EmpID
),
above AS (
  SELECT EmpID, manager, 1 AS steps, [EmpID, manager] AS seen FROM line
  UNION ALL
  SELECT a.EmpID, l.manager, a.steps + 1, list_append(a.seen, l.manager)
  FROM above a JOIN line l ON l.EmpID = a.manager WHERE NOT list_contains(a.seen, l.manager)
),
active AS (SELECT DISTINCT EmpID FROM employee_roster WHERE lower(EmploymentStatus) = 'active')
SELECT manager AS EmpID, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS all_reports,
       count(active.EmpID) AS active_reports, max(steps)::INT AS levels
FROM above LEFT JOIN active USING (EmpID) GROUP BY manager
