-- The raw feed with the four sensors typed as double: surrounding white space ignored, malformed text NULL.
SELECT "timestamp", functional_location, equipment_type, manufacturer, installation_date, country, region,
  CASE WHEN regexp_full_match(trim(temperature), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim(temperature) AS DOUBLE) END AS temperature,
  CASE WHEN regexp_full_match(trim(pressure), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim(pressure) AS DOUBLE) END AS pressure,
  CASE WHEN regexp_full_match(trim(vibration), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim(vibration) AS DOUBLE) END AS vibration,
  CASE WHEN regexp_full_match(trim(flow_rate), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim(flow_rate) AS DOUBLE) END AS flow_rate,
  last_maintenance_date, maintenance_type, days_since_last_maintenance, "year", "month", "day", "hour",
  equipment_age, efficiency, anomaly_score
FROM sensor_readings
