-- The attrition mart of the roster against that of the merged roster.
WITH old AS (SELECT * FROM /*ATTRITION_MART*/ m),
new AS (
  WITH employee_roster AS (SELECT * FROM /*MERGED_ROSTER*/ r)
  SELECT * FROM /*ATTRITION_MART*/ m
)
SELECT coalesce(old.department, new.department) AS department,
       coalesce(old.total_headcount, 0) AS headcount_before, coalesce(new.total_headcount, 0) AS headcount_after,
       coalesce(old.total_terminations, 0) AS terminations_before, coalesce(new.total_terminations, 0) AS terminations_after,
       old.attrition_rate_pct AS attrition_pct_before, new.attrition_rate_pct AS attrition_pct_after,
       round(new.attrition_rate_pct - old.attrition_rate_pct, 1) AS attrition_change_points
FROM old FULL JOIN new ON old.department IS NOT DISTINCT FROM new.department
