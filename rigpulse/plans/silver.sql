-- Silver: bronze plus equipment age (as of 2024-04-01), status and maintenance flag.
WITH aged AS (
  SELECT *, CAST(DATE '2024-04-01' - CAST(installation_date AS DATE) AS INTEGER) AS equipment_age_days FROM bronze
)
SELECT *,
  CASE WHEN temperature > 100 OR pressure > 400 OR vibration > 8 OR flow_rate > 1000
       THEN 'WARNING' ELSE 'NORMAL' END AS equipment_status,
  CASE WHEN (equipment_age_days > 365 AND (temperature > 90 OR vibration > 5))
         OR (temperature > 95 AND vibration > 7 AND pressure > 350)
         OR (equipment_type = 'PUMP' AND flow_rate < 100)
         OR (equipment_type = 'HEAT EXCHANGER' AND temperature > 85)
       THEN 'YES' ELSE 'NO' END AS maintenance_needed
FROM aged
