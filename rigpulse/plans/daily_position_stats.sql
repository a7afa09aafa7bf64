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
FROM silver GROUP BY 1, 2
