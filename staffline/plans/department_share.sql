-- Headcount per trimmed department and its share of all rows.
SELECT trim(Department) AS department, CAST(count(*) AS BIGINT) AS headcount,
       100.0 * count(*) / (SELECT count(*) FROM employee_roster) AS pct_of_workforce
FROM employee_roster GROUP BY trim(Department)
