-- The raw feed with its three time columns parsed; text that is not a date or date-time becomes NULL.
SELECT
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast("timestamp" AS TIMESTAMP) END AS "timestamp",
    functional_location, equipment_type, manufacturer,
    CASE WHEN regexp_full_match(installation_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(installation_date AS TIMESTAMP) END AS installation_date,
    country, region, temperature, pressure, vibration, flow_rate,
    CASE WHEN regexp_full_match(last_maintenance_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN try_cast(last_maintenance_date AS TIMESTAMP) END AS last_maintenance_date,
    maintenance_type, days_since_last_maintenance, "year", "month", "day", "hour",
    equipment_age, efficiency, anomaly_score
  FROM sensor_readings
