-- Distinct extract lines typed: blank text to NULL, names flipped, numbers and dates parsed;
-- bad_columns lists the columns whose non-blank text failed to parse.
SELECT source_file, line_number, extracted_at,
  CASE WHEN regexp_full_match(trim(nullif(EmpID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(EmpID, '')), '\.0+$', '') AS BIGINT) END AS EmpID,
  CASE WHEN len(string_split(nullif(Employee_Name, ''), ',')) >= 2 THEN string_split(nullif(Employee_Name, ''), ',')[2] || ' ' || string_split(nullif(Employee_Name, ''), ',')[1] END AS Employee_Name,
  nullif(Sex, '') AS Sex,
  nullif(MaritalDesc, '') AS MaritalDesc,
  CASE WHEN regexp_full_match(trim(nullif(DeptID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(DeptID, '')), '\.0+$', '') AS INTEGER) END AS DeptID,
  CASE WHEN regexp_full_match(trim(nullif(FromDiversityJobFairID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(FromDiversityJobFairID, '')), '\.0+$', '') AS INTEGER) END AS FromDiversityJobFairID,
  CASE WHEN regexp_full_match(trim(nullif(Salary, '')), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(nullif(Salary, '')) AS DECIMAL(10,2)) END AS Salary,
  nullif(Position, '') AS Position,
  nullif(State, '') AS State,
  nullif(Zip, '') AS Zip,
  (SELECT CASE WHEN d > DATE '2019-07-01' THEN CAST(d - INTERVAL 100 YEAR AS DATE) ELSE d END FROM (SELECT TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE) AS d)) AS DOB,
  nullif(CitizenDesc, '') AS CitizenDesc,
  nullif(HispanicLatino, '') AS HispanicLatino,
  nullif(RaceDesc, '') AS RaceDesc,
  TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE) AS DateofHire,
  TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE) AS DateofTermination,
  nullif(TermReason, '') AS TermReason,
  nullif(EmploymentStatus, '') AS EmploymentStatus,
  nullif(Department, '') AS Department,
  nullif(ManagerName, '') AS ManagerName,
  CASE WHEN regexp_full_match(trim(nullif(ManagerID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(ManagerID, '')), '\.0+$', '') AS BIGINT) END AS ManagerID,
  nullif(RecruitmentSource, '') AS RecruitmentSource,
  nullif(PerformanceScore, '') AS PerformanceScore,
  CASE WHEN regexp_full_match(trim(nullif(EngagementSurvey, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nullif(EngagementSurvey, '')) AS DOUBLE) END AS EngagementSurvey,
  CASE WHEN regexp_full_match(trim(nullif(EmpSatisfaction, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(EmpSatisfaction, '')), '\.0+$', '') AS INTEGER) END AS EmpSatisfaction,
  CASE WHEN regexp_full_match(trim(nullif(SpecialProjectsCount, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(SpecialProjectsCount, '')), '\.0+$', '') AS INTEGER) END AS SpecialProjectsCount,
  TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE) AS LastPerformanceReview_Date,
  CASE WHEN regexp_full_match(trim(nullif(DaysLateLast30, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(DaysLateLast30, '')), '\.0+$', '') AS INTEGER) END AS DaysLateLast30,
  CASE WHEN regexp_full_match(trim(nullif(Absences, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(Absences, '')), '\.0+$', '') AS INTEGER) END AS Absences,
  list_sort(list_filter([CASE WHEN nullif(EmpID, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(EmpID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(EmpID, '')), '\.0+$', '') AS BIGINT) END) IS NULL THEN 'EmpID' END,
    CASE WHEN nullif(DeptID, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(DeptID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(DeptID, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'DeptID' END,
    CASE WHEN nullif(FromDiversityJobFairID, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(FromDiversityJobFairID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(FromDiversityJobFairID, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'FromDiversityJobFairID' END,
    CASE WHEN nullif(Salary, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(Salary, '')), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(nullif(Salary, '')) AS DECIMAL(10,2)) END) IS NULL THEN 'Salary' END,
    CASE WHEN nullif(DOB, '') IS NOT NULL AND ((SELECT CASE WHEN d > DATE '2019-07-01' THEN CAST(d - INTERVAL 100 YEAR AS DATE) ELSE d END FROM (SELECT TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DOB, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE) AS d))) IS NULL THEN 'DOB' END,
    CASE WHEN nullif(DateofHire, '') IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofHire, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE)) IS NULL THEN 'DateofHire' END,
    CASE WHEN nullif(DateofTermination, '') IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(DateofTermination, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE)) IS NULL THEN 'DateofTermination' END,
    CASE WHEN nullif(ManagerID, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(ManagerID, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(ManagerID, '')), '\.0+$', '') AS BIGINT) END) IS NULL THEN 'ManagerID' END,
    CASE WHEN nullif(EngagementSurvey, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(EngagementSurvey, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nullif(EngagementSurvey, '')) AS DOUBLE) END) IS NULL THEN 'EngagementSurvey' END,
    CASE WHEN nullif(EmpSatisfaction, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(EmpSatisfaction, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(EmpSatisfaction, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'EmpSatisfaction' END,
    CASE WHEN nullif(SpecialProjectsCount, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(SpecialProjectsCount, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(SpecialProjectsCount, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'SpecialProjectsCount' END,
    CASE WHEN nullif(LastPerformanceReview_Date, '') IS NOT NULL AND (TRY_CAST(CASE WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})') THEN lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{4})', 2), 2, '0')
      WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})') THEN lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 1), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 2), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{4})-(\d{2})-(\d{2})', 3), 2, '0')
      WHEN regexp_full_match(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})') THEN lpad(CASE WHEN CAST(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3) AS INTEGER) >= 70 THEN 19 ELSE 20 END || regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 3), 4, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 1), 2, '0') || '-' || lpad(regexp_extract(trim(nullif(LastPerformanceReview_Date, '')), '(\d{1,2})/(\d{1,2})/(\d{2})', 2), 2, '0') END AS DATE)) IS NULL THEN 'LastPerformanceReview_Date' END,
    CASE WHEN nullif(DaysLateLast30, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(DaysLateLast30, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(DaysLateLast30, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'DaysLateLast30' END,
    CASE WHEN nullif(Absences, '') IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nullif(Absences, '')), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(nullif(Absences, '')), '\.0+$', '') AS INTEGER) END) IS NULL THEN 'Absences' END], lambda x: x IS NOT NULL)) AS bad_columns
FROM (SELECT DISTINCT ON (source_file, line_number) * FROM employee_extract) raw
