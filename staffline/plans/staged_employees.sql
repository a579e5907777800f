-- Staging layer over employee_roster, as of 2019-07-01.
SELECT
  CAST(EmpID AS BIGINT) AS EmpID,
  trim(Employee_Name) AS employee_name,
  trim(Sex) AS gender,
  MaritalDesc AS marital_status,
  trim(Department) AS department,
  trim(Position) AS job_title,
  Salary AS annual_salary,
  -- money in whole cents, divided and rounded half up with integer arithmetic
  CAST(((CAST(Salary * 100 AS HUGEINT) * 2 + 12) // 24) * 0.01 AS DECIMAL(12,2)) AS monthly_salary,
  CAST(((CAST(Salary * 100 AS HUGEINT) * 2 + 260) // 520) * 0.01 AS DECIMAL(12,2)) AS daily_rate,
  DateofHire AS hire_date,
  DateofTermination AS termination_date,
  date_diff('day', DateofHire, coalesce(DateofTermination, DATE '2019-07-01')) / 365.0 AS tenure_years,
  CAST(year(DateofHire) AS INTEGER) AS hire_year,
  EmploymentStatus AS employment_status,
  CASE WHEN lower(EmploymentStatus) = 'active' THEN 'Active' ELSE 'Terminated' END AS status_simplified,
  CAST(CASE WHEN lower(EmploymentStatus) = 'active' THEN 0 ELSE 1 END AS INTEGER) AS is_terminated,
  TermReason AS termination_reason,
  CASE
    WHEN lower(TermReason) IN ('another position', 'more money', 'career change', 'hours',
                               'return to school', 'relocation out of area', 'unhappy')
      THEN 'Voluntary — Potentially Preventable'
    WHEN lower(TermReason) IN ('no-call, no-show', 'attendance', 'performance')
      THEN 'Involuntary — Performance/Conduct'
    WHEN lower(TermReason) = 'n/a-stillemployed' THEN 'N/A — Active'
    ELSE 'Other'
  END AS termination_category,
  PerformanceScore AS performance_score,
  CAST(CASE lower(PerformanceScore)
    WHEN 'exceeds' THEN 4 WHEN 'fully meets' THEN 3
    WHEN 'needs improvement' THEN 2 WHEN 'pip' THEN 1 END AS INTEGER) AS performance_rank,
  CASE WHEN isnan(EngagementSurvey) THEN NULL ELSE EngagementSurvey END AS engagement_score,
  EmpSatisfaction AS satisfaction_score,
  RecruitmentSource AS recruitment_source,
  CASE WHEN FromDiversityJobFairID = 1 THEN 'Yes' ELSE 'No' END AS diversity_hire,
  Absences AS total_absences,
  DaysLateLast30 AS days_late_last_30,
  CAST(((CAST(Salary * 100 AS HUGEINT) * Absences * 2 + 260) // 520) * 0.01 AS DECIMAL(14,2)) AS absence_cost_usd,
  ManagerName AS manager_name,
  CAST(ManagerID AS BIGINT) AS manager_emp_id,
  SpecialProjectsCount AS special_projects_count,
  LastPerformanceReview_Date AS last_review_date
FROM employee_roster
