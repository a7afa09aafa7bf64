-- Cleaned feed (run date) and cleaned later delivery (next day) as one table; missing columns are NULL.
SELECT *, CAST(NULL AS TIMESTAMP) AS delivered_at, CAST(NULL AS BIGINT) AS delivery_id, DATE '2024-04-01' AS run_date
FROM bronze
UNION ALL
SELECT "timestamp", functional_location, equipment_type, manufacturer, installation_date, country, region,
  temperature, pressure, vibration, flow_rate, last_maintenance_date, maintenance_type, days_since_last_maintenance,
  "year", "month", "day", "hour", equipment_age, efficiency, CAST(NULL AS DOUBLE) AS anomaly_score,
  delivered_at, delivery_id, DATE '2024-04-02' AS run_date
FROM delivery
