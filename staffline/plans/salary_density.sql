-- Gaussian kernel density of salary on 200 points, scaled to 30-bin histogram counts.
WITH v AS (SELECT CAST(Salary AS DOUBLE) AS x FROM employee_roster WHERE Salary IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(p.point AS INTEGER) AS point, s.lo + p.point * (s.hi - s.lo) / 199.0 AS gx
      FROM range(200) p(point), s)
SELECT g.point, g.gx AS x,
       sum(exp(-pow(g.gx - v.x, 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow(g.gx - v.x, 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) * s.n * (s.hi - s.lo) / 30.0 AS scaled_count
FROM g, v, s
WHERE s.h > 0
GROUP BY g.point, g.gx, s.n, s.h, s.hi, s.lo
ORDER BY g.point
