-- Lines delivered more than once, identical in every column.
SELECT source_file, line_number, CAST(count(*) AS BIGINT) AS copies
FROM employee_extract
GROUP BY ALL
HAVING count(*) > 1
