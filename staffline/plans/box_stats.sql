-- Box-plot statistics of salary per trimmed department.
WITH v AS (SELECT trim(Department) AS grp, CAST(Salary AS DOUBLE) AS x FROM employee_roster
           WHERE trim(Department) IS NOT NULL AND Salary IS NOT NULL),
q AS (SELECT grp, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.grp, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, f.q3 - f.q1 AS iqr,
       min(v.x) FILTER (WHERE v.x >= f.lf AND v.x <= f.uf) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x >= f.lf AND v.x <= f.uf) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.x < f.lf OR v.x > f.uf) AS BIGINT) AS outlier_count
FROM f JOIN v ON v.grp = f.grp
GROUP BY f.grp, f.n, f.q1, f.median, f.q3, f.lf, f.uf
