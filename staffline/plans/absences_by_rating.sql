-- Mean absences for each of the four ratings.
WITH r(rating, sort_order) AS (
  VALUES ('Exceeds', 1), ('Fully Meets', 2), ('Needs Improvement', 3), ('PIP', 4))
SELECT r.rating, CAST(r.sort_order AS INTEGER) AS sort_order, avg(CAST(v.Absences AS DOUBLE)) AS avg_absences
FROM r LEFT JOIN /*DASHBOARD_VIEW*/ v ON v.PerformanceScore = r.rating
GROUP BY r.rating, r.sort_order
