WITH p AS (
  SELECT
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
    upper(functional_location) AS functional_location, upper(equipment_type) AS equipment_type, upper(manufacturer) AS manufacturer,
    CASE WHEN regexp_full_match(installation_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(installation_date AS TIMESTAMP) END AS installation_date,
    upper(country) AS country, upper(region) AS region, temperature, pressure, vibration, flow_rate,
    CASE WHEN regexp_full_match(last_maintenance_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(last_maintenance_date AS TIMESTAMP) END AS last_maintenance_date,
    maintenance_type, days_since_last_maintenance, "year", "month", "day", "hour", equipment_age, efficiency, delivered_at
  FROM readings_delta
), c AS (
  SELECT DISTINCT * FROM p
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(temperature) AND NOT isnan(pressure) AND NOT isnan(vibration)
    AND NOT isnan(flow_rate) AND NOT isnan(efficiency)
), a AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS known_from FROM bronze
  UNION ALL
  SELECT * EXCLUDE (delivered_at), CAST(NULL AS DOUBLE) AS anomaly_score, delivered_at AS known_from FROM c
), v AS (
  SELECT *, lead(known_from) OVER (PARTITION BY functional_location, "timestamp" ORDER BY known_from NULLS FIRST) AS known_to
  FROM (SELECT DISTINCT functional_location, "timestamp", known_from FROM a)
)
SELECT a.*, v.known_to
FROM a JOIN v ON a.functional_location = v.functional_location AND a."timestamp" = v."timestamp" AND a.known_from IS NOT DISTINCT FROM v.known_from
