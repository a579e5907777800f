-- Announced against landed lines per extract file.
WITH landed AS (
  SELECT source_file, count(*) AS landed_rows, count(DISTINCT line_number) AS distinct_lines
  FROM employee_extract GROUP BY source_file
)
SELECT coalesce(m.source_file, l.source_file) AS source_file,
       CAST(m.expected_rows AS BIGINT) AS expected_rows,
       CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(l.distinct_lines, 0) - m.expected_rows AS BIGINT) AS difference,
       CASE WHEN coalesce(l.distinct_lines, 0) = m.expected_rows THEN 'PASS' ELSE 'FAIL' END AS status
FROM load_manifest m FULL OUTER JOIN landed l ON m.source_file = l.source_file
