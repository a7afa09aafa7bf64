WITH t AS (
  SELECT functional_location, "timestamp",
    CASE WHEN bool_or(equipment_status = 'WARNING') THEN 'WARNING' ELSE 'NORMAL' END AS status
  FROM silver GROUP BY 1, 2
), l AS (
  SELECT *, lag(status) OVER (PARTITION BY functional_location ORDER BY "timestamp") AS prev FROM t
)
SELECT functional_location, "timestamp", prev AS from_status, status AS to_status FROM l
WHERE prev IS NOT NULL AND prev <> status
