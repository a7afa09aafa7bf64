-- Cleaned later delivery: times parsed, content repeats collapsed to the latest delivery,
-- incomplete rows dropped, labels upper-cased.
WITH p AS (
  SELECT
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
    functional_location, equipment_type, manufacturer,
    CASE WHEN regexp_full_match(installation_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(installation_date AS TIMESTAMP) END AS installation_date,
    country, region, temperature, pressure, vibration, flow_rate,
    CASE WHEN regexp_full_match(last_maintenance_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(last_maintenance_date AS TIMESTAMP) END AS last_maintenance_date,
    maintenance_type, days_since_last_maintenance, "year", "month", "day", "hour", equipment_age, efficiency,
    delivered_at, delivery_id
  FROM readings_delta
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", functional_location, equipment_type, manufacturer,
      installation_date, country, region, temperature, pressure, vibration, flow_rate, last_maintenance_date,
      maintenance_type, days_since_last_maintenance, "year", "month", "day", "hour", equipment_age, efficiency
      ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM p
  ) WHERE rn = 1
)
SELECT "timestamp", upper(functional_location) AS functional_location, upper(equipment_type) AS equipment_type,
  upper(manufacturer) AS manufacturer, installation_date, upper(country) AS country, upper(region) AS region,
  temperature, pressure, vibration, flow_rate, last_maintenance_date, maintenance_type, days_since_last_maintenance,
  "year", "month", "day", "hour", equipment_age, efficiency, delivered_at, delivery_id
FROM d
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(pressure) AND NOT isnan(vibration)
  AND NOT isnan(flow_rate) AND NOT isnan(efficiency)
