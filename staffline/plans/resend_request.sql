-- Every announced line that did not land and every line that failed typing, in runs.
WITH announced AS (
  SELECT source_file, unnest(generate_series(2, expected_rows + 1)) AS line_number FROM load_manifest
), wanted AS (
  SELECT source_file, line_number, 'lost' AS reason FROM announced
  ANTI JOIN employee_extract USING (source_file, line_number)
  UNION ALL
  SELECT DISTINCT source_file, line_number, 'rejected' FROM /*TYPED_EXTRACT*/ t WHERE len(bad_columns) > 0
), runs AS (
  SELECT *, line_number - row_number() OVER (PARTITION BY source_file, reason ORDER BY line_number) AS run FROM wanted
)
SELECT source_file, min(line_number) AS first_line, max(line_number) AS last_line, count(*) AS line_count, reason,
       any_value(sender_system) AS sender_system
FROM runs LEFT JOIN load_manifest USING (source_file) GROUP BY source_file, reason, run
