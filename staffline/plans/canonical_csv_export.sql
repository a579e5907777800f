-- Canonical rows rendered as CSV text: NULL as empty, dates ISO, money with two decimals.
SELECT coalesce(CAST(EmpID AS VARCHAR), '') AS EmpID,
       coalesce(CAST(Employee_Name AS VARCHAR), '') AS Employee_Name,
       coalesce(CAST(Sex AS VARCHAR), '') AS Sex,
       coalesce(CAST(MaritalDesc AS VARCHAR), '') AS MaritalDesc,
       coalesce(CAST(DeptID AS VARCHAR), '') AS DeptID,
       coalesce(CAST(FromDiversityJobFairID AS VARCHAR), '') AS FromDiversityJobFairID,
       coalesce(CAST(Salary AS VARCHAR), '') AS Salary,
       coalesce(CAST(Position AS VARCHAR), '') AS Position,
       coalesce(CAST(State AS VARCHAR), '') AS State,
       coalesce(CAST(Zip AS VARCHAR), '') AS Zip,
       coalesce(CAST(DOB AS VARCHAR), '') AS DOB,
       coalesce(CAST(CitizenDesc AS VARCHAR), '') AS CitizenDesc,
       coalesce(CAST(HispanicLatino AS VARCHAR), '') AS HispanicLatino,
       coalesce(CAST(RaceDesc AS VARCHAR), '') AS RaceDesc,
       coalesce(CAST(DateofHire AS VARCHAR), '') AS DateofHire,
       coalesce(CAST(DateofTermination AS VARCHAR), '') AS DateofTermination,
       coalesce(CAST(TermReason AS VARCHAR), '') AS TermReason,
       coalesce(CAST(EmploymentStatus AS VARCHAR), '') AS EmploymentStatus,
       coalesce(CAST(Department AS VARCHAR), '') AS Department,
       coalesce(CAST(ManagerName AS VARCHAR), '') AS ManagerName,
       coalesce(CAST(ManagerID AS VARCHAR), '') AS ManagerID,
       coalesce(CAST(RecruitmentSource AS VARCHAR), '') AS RecruitmentSource,
       coalesce(CAST(PerformanceScore AS VARCHAR), '') AS PerformanceScore,
       coalesce(CAST(EngagementSurvey AS VARCHAR), '') AS EngagementSurvey,
       coalesce(CAST(EmpSatisfaction AS VARCHAR), '') AS EmpSatisfaction,
       coalesce(CAST(SpecialProjectsCount AS VARCHAR), '') AS SpecialProjectsCount,
       coalesce(CAST(LastPerformanceReview_Date AS VARCHAR), '') AS LastPerformanceReview_Date,
       coalesce(CAST(DaysLateLast30 AS VARCHAR), '') AS DaysLateLast30,
       coalesce(CAST(Absences AS VARCHAR), '') AS Absences
FROM /*INGESTED_EXTRACT*/ ie
