-- Mean tenure per recruitment source.
SELECT RecruitmentSource AS source, avg(tenure_years) AS avg_tenure_years
FROM /*DASHBOARD_VIEW*/ v WHERE RecruitmentSource IS NOT NULL
GROUP BY RecruitmentSource ORDER BY avg_tenure_years DESC
