-- Absence cost and mean absences of actives per department.
SELECT Department AS department,
       coalesce(sum(CAST(Salary AS DOUBLE) / 260 * Absences), 0.0) AS total_absence_cost,
       avg(Absences) AS avg_absences
FROM /*DASHBOARD_VIEW*/ v WHERE EmploymentStatus = 'Active' AND Department IS NOT NULL
GROUP BY Department ORDER BY total_absence_cost DESC
