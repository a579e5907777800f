-- Headcount, leavers and preventable exits per manager, with the manager's own name.
WITH s AS (SELECT * FROM /*STAGED_EMPLOYEES*/ stg),
m AS (
  SELECT manager_emp_id AS ManagerID, count(*) AS headcount, sum(is_terminated) AS terminations,
         count(*) FILTER (WHERE termination_category = 'Voluntary — Potentially Preventable') AS preventable_exits
  FROM s WHERE manager_emp_id IS NOT NULL GROUP BY manager_emp_id
),
n AS (SELECT EmpID, min(employee_name) AS manager_name FROM s GROUP BY EmpID)
SELECT m.ManagerID, n.manager_name, CAST(m.headcount AS BIGINT) AS headcount,
       CAST(m.terminations AS BIGINT) AS terminations,
       ((2000 * m.terminations + m.headcount) // (2 * m.headcount)) / 10.0 AS attrition_rate_pct,
       CAST(m.preventable_exits AS BIGINT) AS preventable_exits,
       ((2000 * m.preventable_exits + m.headcount) // (2 * m.headcount)) / 10.0 AS preventable_rate_pct
FROM m LEFT JOIN n ON n.EmpID = m.ManagerID
ORDER BY preventable_exits DESC, ManagerID
