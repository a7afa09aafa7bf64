-- Readings after merging the cleaned delivery: per (position, time) the latest delivery wins.
WITH u AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS delivered_at FROM bronze
  UNION ALL
  SELECT "timestamp", functional_location, equipment_type, manufacturer, installation_date, country, region,
    temperature, pressure, vibration, flow_rate, last_maintenance_date, maintenance_type, days_since_last_maintenance,
    "year", "month", "day", "hour", equipment_age, efficiency, CAST(NULL AS DOUBLE) AS anomaly_score, delivered_at
  FROM delivery
), r AS (
  SELECT *, max(delivered_at) OVER (PARTITION BY functional_location, "timestamp") AS latest FROM u
)
SELECT * EXCLUDE (latest) FROM r WHERE latest IS NULL
UNION ALL
SELECT DISTINCT * EXCLUDE (latest) FROM r WHERE delivered_at = latest
