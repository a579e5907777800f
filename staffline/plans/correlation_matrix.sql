-- Pairwise-complete Pearson correlation of salary, satisfaction and absences.
WITH v AS (SELECT CAST(Salary AS DOUBLE) AS a0, CAST(EmpSatisfaction AS DOUBLE) AS a1,
                  CAST(Absences AS DOUBLE) AS a2 FROM employee_roster),
p AS (
  SELECT 'Salary' AS var_a, 'Salary' AS var_b, a0 AS x, a0 AS y FROM v
  UNION ALL SELECT 'Salary', 'EmpSatisfaction', a0, a1 FROM v
  UNION ALL SELECT 'Salary', 'Absences', a0, a2 FROM v
  UNION ALL SELECT 'EmpSatisfaction', 'Salary', a1, a0 FROM v
  UNION ALL SELECT 'EmpSatisfaction', 'EmpSatisfaction', a1, a1 FROM v
  UNION ALL SELECT 'EmpSatisfaction', 'Absences', a1, a2 FROM v
  UNION ALL SELECT 'Absences', 'Salary', a2, a0 FROM v
  UNION ALL SELECT 'Absences', 'EmpSatisfaction', a2, a1 FROM v
  UNION ALL SELECT 'Absences', 'Absences', a2, a2 FROM v
)
SELECT var_a, var_b,
       CASE WHEN count(x) FILTER (WHERE y IS NOT NULL) >= 2
             AND stddev_samp(x) FILTER (WHERE y IS NOT NULL) > 0
             AND stddev_samp(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN CASE WHEN var_a = var_b THEN 1.0
                      ELSE corr(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END END AS corr
FROM p GROUP BY var_a, var_b
