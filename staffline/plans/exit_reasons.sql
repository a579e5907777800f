-- The eight most common reasons among leavers.
SELECT TermReason AS reason, CAST(count(*) AS BIGINT) AS leavers
FROM /*DASHBOARD_VIEW*/ v WHERE is_terminated = 1 AND TermReason IS NOT NULL
GROUP BY TermReason ORDER BY leavers DESC, reason ASC LIMIT 8
