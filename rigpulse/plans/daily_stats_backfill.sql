WITH keys AS (SELECT DISTINCT functional_location, CAST("timestamp" AS DATE) AS reading_date FROM delivery),
m AS (
  SELECT *, CAST(DATE '2024-04-01' - CAST(installation_date AS DATE) AS INTEGER) AS equipment_age_days FROM merged
  WHERE (functional_location, CAST("timestamp" AS DATE)) IN (SELECT (functional_location, reading_date) FROM keys)
), s AS (
  SELECT *,
    CASE WHEN temperature > 100 OR pressure > 400 OR vibration > 8 OR flow_rate > 1000 THEN 'WARNING' ELSE 'NORMAL' END AS equipment_status,
    CASE WHEN (equipment_age_days > 365 AND (temperature > 90 OR vibration > 5))
           OR (temperature > 95 AND vibration > 7 AND pressure > 350)
           OR (equipment_type = 'PUMP' AND flow_rate < 100)
           OR (equipment_type = 'HEAT EXCHANGER' AND temperature > 85) THEN 'YES' ELSE 'NO' END AS maintenance_needed
  FROM m
)
SELECT functional_location, CAST("timestamp" AS DATE) AS reading_date, count(*) AS readings,
  min(CASE WHEN NOT isnan(temperature) THEN temperature END) AS min_temperature,
  max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
  avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temperature,
  min(CASE WHEN NOT isnan(pressure) THEN pressure END) AS min_pressure,
  max(CASE WHEN NOT isnan(pressure) THEN pressure END) AS max_pressure,
  avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS avg_pressure,
  min(CASE WHEN NOT isnan(vibration) THEN vibration END) AS min_vibration,
  max(CASE WHEN NOT isnan(vibration) THEN vibration END) AS max_vibration,
  avg(CASE WHEN NOT isnan(vibration) THEN vibration END) AS avg_vibration,
  min(CASE WHEN NOT isnan(flow_rate) THEN flow_rate END) AS min_flow_rate,
  max(CASE WHEN NOT isnan(flow_rate) THEN flow_rate END) AS max_flow_rate,
  avg(CASE WHEN NOT isnan(flow_rate) THEN flow_rate END) AS avg_flow_rate,
  count(*) FILTER (WHERE equipment_status = 'WARNING') AS warnings,
  count(*) FILTER (WHERE maintenance_needed = 'YES') AS maintenance_flags
FROM s GROUP BY 1, 2
