-- The feed after a CSV round trip with inferred types: empty text reads back as NULL, the maintenance
-- day (dates and date-times, nothing malformed) becomes a timestamp, counters stay integers and scores doubles.
SELECT
  NULLIF("timestamp", '') AS "timestamp",
  NULLIF("functional_location", '') AS "functional_location",
  NULLIF("equipment_type", '') AS "equipment_type",
  NULLIF("manufacturer", '') AS "manufacturer",
  NULLIF("installation_date", '') AS "installation_date",
  NULLIF("country", '') AS "country",
  NULLIF("region", '') AS "region",
  NULLIF("temperature", '') AS "temperature",
  NULLIF("pressure", '') AS "pressure",
  NULLIF("vibration", '') AS "vibration",
  NULLIF("flow_rate", '') AS "flow_rate",
  TRY_CAST(NULLIF(last_maintenance_date, '') AS TIMESTAMP) AS last_maintenance_date,
  NULLIF(maintenance_type, '') AS maintenance_type,
  days_since_last_maintenance,
  "year",
  "month",
  "day",
  "hour",
  equipment_age,
  efficiency,
  anomaly_score
FROM sensor_readings
