-- Filter choices over the dashboard view.
SELECT list_sort(list_distinct(list(Department))) AS departments,
       list_sort(list_distinct(list(EmploymentStatus))) AS statuses,
       CAST(trunc(min(Salary)) AS BIGINT) AS salary_min,
       CAST(trunc(max(Salary)) AS BIGINT) AS salary_max
FROM /*DASHBOARD_VIEW*/ v
