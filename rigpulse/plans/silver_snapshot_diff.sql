WITH news AS (
  SELECT *, CAST(DATE '2024-04-01' - CAST(installation_date AS DATE) AS INTEGER) AS equipment_age_days FROM merged
), ns AS (
  SELECT *,
    CASE WHEN temperature > 100 OR pressure > 400 OR vibration > 8 OR flow_rate > 1000 THEN 'WARNING' ELSE 'NORMAL' END AS equipment_status,
    CASE WHEN (equipment_age_days > 365 AND (temperature > 90 OR vibration > 5))
           OR (temperature > 95 AND vibration > 7 AND pressure > 350)
           OR (equipment_type = 'PUMP' AND flow_rate < 100)
           OR (equipment_type = 'HEAT EXCHANGER' AND temperature > 85) THEN 'YES' ELSE 'NO' END AS maintenance_needed
  FROM news
), o AS (
  SELECT * FROM (SELECT functional_location, "timestamp", equipment_status, maintenance_needed, row_number() OVER (
    PARTITION BY functional_location, "timestamp" ORDER BY temperature DESC NULLS LAST, equipment_status DESC, maintenance_needed DESC) AS rn
  FROM silver) WHERE rn = 1
), n AS (
  SELECT * FROM (SELECT functional_location, "timestamp", equipment_status, maintenance_needed, row_number() OVER (
    PARTITION BY functional_location, "timestamp" ORDER BY temperature DESC NULLS LAST, equipment_status DESC, maintenance_needed DESC) AS rn
  FROM ns) WHERE rn = 1
)
SELECT coalesce(o.functional_location, n.functional_location) AS functional_location,
  coalesce(o."timestamp", n."timestamp") AS "timestamp",
  CASE WHEN n.functional_location IS NULL THEN 'removed' WHEN o.functional_location IS NULL THEN 'added' ELSE 'flag_changed' END AS change,
  o.equipment_status AS old_status, n.equipment_status AS new_status,
  o.maintenance_needed AS old_maintenance, n.maintenance_needed AS new_maintenance
FROM o FULL OUTER JOIN n ON o.functional_location = n.functional_location AND o."timestamp" = n."timestamp"
WHERE o.functional_location IS NULL OR n.functional_location IS NULL
   OR o.equipment_status <> n.equipment_status OR o.maintenance_needed <> n.maintenance_needed
