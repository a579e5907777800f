-- Canonical rows of the clean extract lines, with NULL manager ids filled
-- from names that carry exactly one known id.
WITH t AS (SELECT * EXCLUDE (bad_columns) FROM /*TYPED_EXTRACT*/ te WHERE len(bad_columns) = 0),
lk AS (
  SELECT ManagerName, min(ManagerID) AS imputed
  FROM (SELECT DISTINCT ManagerName, ManagerID FROM t
        WHERE ManagerName IS NOT NULL AND ManagerID IS NOT NULL) p
  GROUP BY ManagerName HAVING count(*) = 1
)
SELECT t.* REPLACE (coalesce(t.ManagerID, CASE WHEN t.ManagerName IS NOT NULL THEN lk.imputed END) AS ManagerID)
FROM t LEFT JOIN lk ON t.ManagerID IS NULL AND t.ManagerName = lk.ManagerName
