-- The 20 most recent cleaned readings; ties by position, then every column in feed order.
SELECT * FROM bronze
ORDER BY "timestamp" DESC, functional_location NULLS FIRST, equipment_type NULLS FIRST, manufacturer NULLS FIRST,
  installation_date NULLS FIRST, country NULLS FIRST, region NULLS FIRST, temperature NULLS FIRST,
  pressure NULLS FIRST, vibration NULLS FIRST, flow_rate NULLS FIRST, last_maintenance_date NULLS FIRST,
  maintenance_type NULLS FIRST, days_since_last_maintenance NULLS FIRST, "year" NULLS FIRST, "month" NULLS FIRST,
  "day" NULLS FIRST, "hour" NULLS FIRST, equipment_age NULLS FIRST, efficiency NULLS FIRST, anomaly_score NULLS FIRST
LIMIT 20
