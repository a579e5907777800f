-- Department attrition mart over the staging layer.
-- Rounded means use exact integer arithmetic: floor((2 * 10^p * sum + n) / (2n)) / 10^p.
WITH s AS (
  SELECT *,
         date_diff('day', hire_date, coalesce(termination_date, DATE '2019-07-01')) AS days,
         CAST(CAST(engagement_score AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS eng6
  FROM /*STAGED_EMPLOYEES*/ stg
),
g AS (
  SELECT department,
         count(*) AS n,
         count(*) FILTER (WHERE status_simplified = 'Active') AS active_n,
         sum(is_terminated) AS term_n,
         count(*) FILTER (WHERE termination_category = 'Voluntary — Potentially Preventable') AS vol_n,
         count(*) FILTER (WHERE termination_category = 'Involuntary — Performance/Conduct') AS invol_n,
         sum(days) AS d_sum, count(days) AS d_n,
         sum(days) FILTER (WHERE is_terminated = 1) AS x_sum,
         count(days) FILTER (WHERE is_terminated = 1) AS x_n,
         sum(eng6) FILTER (WHERE status_simplified = 'Active') AS e_sum,
         count(eng6) FILTER (WHERE status_simplified = 'Active') AS e_n,
         sum(satisfaction_score) FILTER (WHERE status_simplified = 'Active') AS s_sum,
         count(satisfaction_score) FILTER (WHERE status_simplified = 'Active') AS s_n,
         sum(absence_cost_usd) AS absence_cost,
         sum(total_absences) AS a_sum, count(total_absences) AS a_n
  FROM s GROUP BY department
)
SELECT department,
       CAST(n AS BIGINT) AS total_headcount,
       CAST(active_n AS BIGINT) AS active_headcount,
       CAST(term_n AS BIGINT) AS total_terminations,
       ((2000 * term_n + n) // (2 * n)) / 10.0 AS attrition_rate_pct,
       CAST(vol_n AS BIGINT) AS voluntary_terminations,
       CAST(invol_n AS BIGINT) AS involuntary_terminations,
       ((2000 * vol_n + n) // (2 * n)) / 10.0 AS preventable_attrition_rate_pct,
       ((20 * d_sum + 365 * d_n) // (730 * nullif(d_n, 0))) / 10.0 AS avg_tenure_years,
       ((20 * x_sum + 365 * x_n) // (730 * nullif(x_n, 0))) / 10.0 AS avg_tenure_at_exit_years,
       ((200 * e_sum + 1000000 * e_n) // (2000000 * nullif(e_n, 0))) / 100.0 AS avg_engagement_active,
       ((200 * s_sum + s_n) // (2 * nullif(s_n, 0))) / 100.0 AS avg_satisfaction_active,
       CAST(absence_cost AS DECIMAL(24,2)) AS total_absence_cost_usd,
       ((20 * a_sum + a_n) // (2 * nullif(a_n, 0))) / 10.0 AS avg_absences_per_employee
FROM g
ORDER BY attrition_rate_pct DESC
