-- Type, non-NULL count and NULL count of every extract column.
SELECT 'source_file' AS column_name, 'string' AS data_type, CAST(count(source_file) AS BIGINT) AS non_null_count, CAST(count(*) - count(source_file) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'line_number' AS column_name, 'bigint' AS data_type, CAST(count(line_number) AS BIGINT) AS non_null_count, CAST(count(*) - count(line_number) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'extracted_at' AS column_name, 'timestamp' AS data_type, CAST(count(extracted_at) AS BIGINT) AS non_null_count, CAST(count(*) - count(extracted_at) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Employee_Name' AS column_name, 'string' AS data_type, CAST(count(Employee_Name) AS BIGINT) AS non_null_count, CAST(count(*) - count(Employee_Name) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'EmpID' AS column_name, 'string' AS data_type, CAST(count(EmpID) AS BIGINT) AS non_null_count, CAST(count(*) - count(EmpID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'MarriedID' AS column_name, 'string' AS data_type, CAST(count(MarriedID) AS BIGINT) AS non_null_count, CAST(count(*) - count(MarriedID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'MaritalStatusID' AS column_name, 'string' AS data_type, CAST(count(MaritalStatusID) AS BIGINT) AS non_null_count, CAST(count(*) - count(MaritalStatusID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'GenderID' AS column_name, 'string' AS data_type, CAST(count(GenderID) AS BIGINT) AS non_null_count, CAST(count(*) - count(GenderID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'EmpStatusID' AS column_name, 'string' AS data_type, CAST(count(EmpStatusID) AS BIGINT) AS non_null_count, CAST(count(*) - count(EmpStatusID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'DeptID' AS column_name, 'string' AS data_type, CAST(count(DeptID) AS BIGINT) AS non_null_count, CAST(count(*) - count(DeptID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'PerfScoreID' AS column_name, 'string' AS data_type, CAST(count(PerfScoreID) AS BIGINT) AS non_null_count, CAST(count(*) - count(PerfScoreID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'FromDiversityJobFairID' AS column_name, 'string' AS data_type, CAST(count(FromDiversityJobFairID) AS BIGINT) AS non_null_count, CAST(count(*) - count(FromDiversityJobFairID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Salary' AS column_name, 'string' AS data_type, CAST(count(Salary) AS BIGINT) AS non_null_count, CAST(count(*) - count(Salary) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Termd' AS column_name, 'string' AS data_type, CAST(count(Termd) AS BIGINT) AS non_null_count, CAST(count(*) - count(Termd) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'PositionID' AS column_name, 'string' AS data_type, CAST(count(PositionID) AS BIGINT) AS non_null_count, CAST(count(*) - count(PositionID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Position' AS column_name, 'string' AS data_type, CAST(count(Position) AS BIGINT) AS non_null_count, CAST(count(*) - count(Position) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'State' AS column_name, 'string' AS data_type, CAST(count(State) AS BIGINT) AS non_null_count, CAST(count(*) - count(State) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Zip' AS column_name, 'string' AS data_type, CAST(count(Zip) AS BIGINT) AS non_null_count, CAST(count(*) - count(Zip) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'DOB' AS column_name, 'string' AS data_type, CAST(count(DOB) AS BIGINT) AS non_null_count, CAST(count(*) - count(DOB) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Sex' AS column_name, 'string' AS data_type, CAST(count(Sex) AS BIGINT) AS non_null_count, CAST(count(*) - count(Sex) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'MaritalDesc' AS column_name, 'string' AS data_type, CAST(count(MaritalDesc) AS BIGINT) AS non_null_count, CAST(count(*) - count(MaritalDesc) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'CitizenDesc' AS column_name, 'string' AS data_type, CAST(count(CitizenDesc) AS BIGINT) AS non_null_count, CAST(count(*) - count(CitizenDesc) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'HispanicLatino' AS column_name, 'string' AS data_type, CAST(count(HispanicLatino) AS BIGINT) AS non_null_count, CAST(count(*) - count(HispanicLatino) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'RaceDesc' AS column_name, 'string' AS data_type, CAST(count(RaceDesc) AS BIGINT) AS non_null_count, CAST(count(*) - count(RaceDesc) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'DateofHire' AS column_name, 'string' AS data_type, CAST(count(DateofHire) AS BIGINT) AS non_null_count, CAST(count(*) - count(DateofHire) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'DateofTermination' AS column_name, 'string' AS data_type, CAST(count(DateofTermination) AS BIGINT) AS non_null_count, CAST(count(*) - count(DateofTermination) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'TermReason' AS column_name, 'string' AS data_type, CAST(count(TermReason) AS BIGINT) AS non_null_count, CAST(count(*) - count(TermReason) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'EmploymentStatus' AS column_name, 'string' AS data_type, CAST(count(EmploymentStatus) AS BIGINT) AS non_null_count, CAST(count(*) - count(EmploymentStatus) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Department' AS column_name, 'string' AS data_type, CAST(count(Department) AS BIGINT) AS non_null_count, CAST(count(*) - count(Department) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'ManagerName' AS column_name, 'string' AS data_type, CAST(count(ManagerName) AS BIGINT) AS non_null_count, CAST(count(*) - count(ManagerName) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'ManagerID' AS column_name, 'string' AS data_type, CAST(count(ManagerID) AS BIGINT) AS non_null_count, CAST(count(*) - count(ManagerID) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'RecruitmentSource' AS column_name, 'string' AS data_type, CAST(count(RecruitmentSource) AS BIGINT) AS non_null_count, CAST(count(*) - count(RecruitmentSource) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'PerformanceScore' AS column_name, 'string' AS data_type, CAST(count(PerformanceScore) AS BIGINT) AS non_null_count, CAST(count(*) - count(PerformanceScore) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'EngagementSurvey' AS column_name, 'string' AS data_type, CAST(count(EngagementSurvey) AS BIGINT) AS non_null_count, CAST(count(*) - count(EngagementSurvey) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'EmpSatisfaction' AS column_name, 'string' AS data_type, CAST(count(EmpSatisfaction) AS BIGINT) AS non_null_count, CAST(count(*) - count(EmpSatisfaction) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'SpecialProjectsCount' AS column_name, 'string' AS data_type, CAST(count(SpecialProjectsCount) AS BIGINT) AS non_null_count, CAST(count(*) - count(SpecialProjectsCount) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'LastPerformanceReview_Date' AS column_name, 'string' AS data_type, CAST(count(LastPerformanceReview_Date) AS BIGINT) AS non_null_count, CAST(count(*) - count(LastPerformanceReview_Date) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'DaysLateLast30' AS column_name, 'string' AS data_type, CAST(count(DaysLateLast30) AS BIGINT) AS non_null_count, CAST(count(*) - count(DaysLateLast30) AS BIGINT) AS null_count FROM employee_extract
UNION ALL
SELECT 'Absences' AS column_name, 'string' AS data_type, CAST(count(Absences) AS BIGINT) AS non_null_count, CAST(count(*) - count(Absences) AS BIGINT) AS null_count FROM employee_extract
