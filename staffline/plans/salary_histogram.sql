-- Thirty equal-width salary bins over [min, max], empty bins included.
WITH v AS (SELECT CAST(Salary AS DOUBLE) AS x FROM employee_roster WHERE Salary IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
c AS (
  SELECT CAST(least(greatest(CASE WHEN b.w > 0 THEN floor((x - b.lo) / b.w) ELSE 0 END, 0), 29) AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.w AS bin_lo, b.lo + (g.bin + 1) * b.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM range(30) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
ORDER BY bin
