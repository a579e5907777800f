-- Active low performers with pay, attendance, surveys and manager.
SELECT EmpID, trim(Employee_Name) AS employee_name, trim(Department) AS department,
       trim(Position) AS job_title, PerformanceScore AS performance_score,
       Salary AS annual_salary, Absences AS total_absences, DaysLateLast30 AS days_late_last_30,
       CASE WHEN isnan(EngagementSurvey) THEN NULL ELSE EngagementSurvey END AS engagement_score,
       EmpSatisfaction AS satisfaction_score, trim(ManagerName) AS manager_name,
       LastPerformanceReview_Date AS last_review_date
FROM employee_roster
WHERE lower(EmploymentStatus) = 'active' AND lower(PerformanceScore) IN ('pip', 'needs improvement')
ORDER BY performance_score, total_absences DESC
