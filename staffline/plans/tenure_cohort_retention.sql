-- Share of each hire-year cohort still employed at its 1st, 2nd and 5th anniversary (as of 2019-07-01).
WITH r AS (
  SELECT year(DateofHire) AS hire_year, DateofTermination AS t,
         CAST(DateofHire + INTERVAL 1 YEAR AS DATE) AS a1,
         CAST(DateofHire + INTERVAL 2 YEAR AS DATE) AS a2,
         CAST(DateofHire + INTERVAL 5 YEAR AS DATE) AS a5
  FROM employee_roster WHERE DateofHire IS NOT NULL
)
SELECT CAST(hire_year AS INTEGER) AS hire_year, CAST(count(*) AS BIGINT) AS hires,
       CAST(count(*) FILTER (WHERE a1 <= DATE '2019-07-01') AS BIGINT) AS eligible_1y,
       100.0 * count(*) FILTER (WHERE a1 <= DATE '2019-07-01' AND (t IS NULL OR t > a1))
             / nullif(count(*) FILTER (WHERE a1 <= DATE '2019-07-01'), 0) AS retained_1y_pct,
       CAST(count(*) FILTER (WHERE a2 <= DATE '2019-07-01') AS BIGINT) AS eligible_2y,
       100.0 * count(*) FILTER (WHERE a2 <= DATE '2019-07-01' AND (t IS NULL OR t > a2))
             / nullif(count(*) FILTER (WHERE a2 <= DATE '2019-07-01'), 0) AS retained_2y_pct,
       CAST(count(*) FILTER (WHERE a5 <= DATE '2019-07-01') AS BIGINT) AS eligible_5y,
       100.0 * count(*) FILTER (WHERE a5 <= DATE '2019-07-01' AND (t IS NULL OR t > a5))
             / nullif(count(*) FILTER (WHERE a5 <= DATE '2019-07-01'), 0) AS retained_5y_pct
FROM r GROUP BY hire_year ORDER BY hire_year
