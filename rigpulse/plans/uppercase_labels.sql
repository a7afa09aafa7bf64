-- The raw feed with position, type, manufacturer, country and region upper-cased (not trimmed).
SELECT "timestamp", upper(functional_location) AS functional_location, upper(equipment_type) AS equipment_type,
  upper(manufacturer) AS manufacturer, installation_date, upper(country) AS country, upper(region) AS region,
  temperature, pressure, vibration, flow_rate, last_maintenance_date, maintenance_type, days_since_last_maintenance,
  "year", "month", "day", "hour", equipment_age, efficiency, anomaly_score
FROM sensor_readings
