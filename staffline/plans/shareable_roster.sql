-- Releases rows round by round, each over the rows that the rounds before it left.
WITH r0 AS (
  SELECT EmpID, trim(Department, E' \t\n\r\f\v') AS department, trim(Position, E' \t\n\r\f\v') AS job_title, trim(Sex, E' \t\n\r\f\v') AS sex,
         year(DateofHire) AS hire_year, year(DOB) // 10 * 10 AS birth_decade, trim(RaceDesc, E' \t\n\r\f\v') AS race,
         round(Salary / 1000)::INT AS salary_thousands, EmploymentStatus AS employment_status, PerformanceScore AS performance_score,
         CASE WHEN NOT isnan(EngagementSurvey) THEN EngagementSurvey END AS engagement_score,
         EmpSatisfaction AS satisfaction_score, Absences AS absences
  FROM employee_roster
), c0 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department, job_title, sex, hire_year, birth_decade, race) AS people FROM r0
), r1 AS (
  SELECT * EXCLUDE (people) FROM c0 WHERE people < 5
), c1 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department, job_title, sex, hire_year, birth_decade) AS people FROM r1
), r2 AS (
  SELECT * EXCLUDE (people) FROM c1 WHERE people < 5
), c2 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department, job_title, sex, hire_year) AS people FROM r2
), r3 AS (
  SELECT * EXCLUDE (people) FROM c2 WHERE people < 5
), c3 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department, job_title, sex) AS people FROM r3
), r4 AS (
  SELECT * EXCLUDE (people) FROM c3 WHERE people < 5
), c4 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department, job_title) AS people FROM r4
), r5 AS (
  SELECT * EXCLUDE (people) FROM c4 WHERE people < 5
), c5 AS (
  SELECT *, count(DISTINCT EmpID) OVER (PARTITION BY department) AS people FROM r5
), r6 AS (
  SELECT * EXCLUDE (people) FROM c5 WHERE people < 5
)
SELECT 0 AS hidden, * EXCLUDE (EmpID, people) FROM c0 WHERE people >= 5
UNION ALL
SELECT 1 AS hidden, * EXCLUDE (EmpID, people) REPLACE (NULL AS race) FROM c1 WHERE people >= 5
UNION ALL
SELECT 2 AS hidden, * EXCLUDE (EmpID, people) REPLACE (NULL AS race, NULL AS birth_decade) FROM c2 WHERE people >= 5
UNION ALL
SELECT 3 AS hidden, * EXCLUDE (EmpID, people) REPLACE (NULL AS race, NULL AS birth_decade, NULL AS hire_year) FROM c3 WHERE people >= 5
UNION ALL
SELECT 4 AS hidden, * EXCLUDE (EmpID, people) REPLACE (NULL AS race, NULL AS birth_decade, NULL AS hire_year, NULL AS sex) FROM c4 WHERE people >= 5
UNION ALL
SELECT 5 AS hidden, * EXCLUDE (EmpID, people) REPLACE (NULL AS race, NULL AS birth_decade, NULL AS hire_year, NULL AS sex, NULL AS job_title) FROM c5 WHERE people >= 5
