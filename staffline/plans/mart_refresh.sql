-- Row counts of the reporting layer, and whether the data checks let it be published.
WITH gate AS (SELECT count(*) = 0 AS published FROM /*QUALITY_GATE*/ q WHERE verdict = 'FAIL')
SELECT view_name, row_count, published FROM gate, (
  SELECT 'v_stg_employees' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM employee_roster
  UNION ALL
  SELECT 'v_rpt_attrition', count(DISTINCT coalesce(trim(Department), chr(0))) FROM employee_roster
  UNION ALL
  SELECT 'v_rpt_compensation', count(*) FROM (
    SELECT DISTINCT trim(Department), trim(Sex), trim(Position), EmploymentStatus
    FROM employee_roster WHERE Department IS NOT NULL) g) counts
