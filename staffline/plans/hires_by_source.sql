-- Rows per recruitment source.
SELECT RecruitmentSource AS source, CAST(count(*) AS BIGINT) AS employees
FROM /*DASHBOARD_VIEW*/ v WHERE RecruitmentSource IS NOT NULL
GROUP BY RecruitmentSource ORDER BY employees DESC
