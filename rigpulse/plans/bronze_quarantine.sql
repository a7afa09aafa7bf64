-- Feed rows that cleaning removes, with the reason: later copies, unparseable times, missing values.
WITH r AS (
  SELECT *,
    CASE WHEN ("timestamp" IS NOT NULL AND NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL, false)) OR ("installation_date" IS NOT NULL AND NOT coalesce(regexp_full_match("installation_date", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("installation_date" AS TIMESTAMP) IS NOT NULL, false)) OR ("last_maintenance_date" IS NOT NULL AND NOT coalesce(regexp_full_match("last_maintenance_date", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("last_maintenance_date" AS TIMESTAMP) IS NOT NULL, false)) THEN 'bad_time'
         WHEN "timestamp" IS NULL OR "functional_location" IS NULL OR "equipment_type" IS NULL OR "manufacturer" IS NULL OR "installation_date" IS NULL OR "country" IS NULL OR "region" IS NULL OR "temperature" IS NULL OR "pressure" IS NULL OR "vibration" IS NULL OR "flow_rate" IS NULL OR "last_maintenance_date" IS NULL OR "maintenance_type" IS NULL OR "days_since_last_maintenance" IS NULL OR "year" IS NULL OR "month" IS NULL OR "day" IS NULL OR "hour" IS NULL OR "equipment_age" IS NULL OR "efficiency" IS NULL OR "anomaly_score" IS NULL OR isnan(efficiency) OR isnan(anomaly_score) THEN 'missing' END AS rejected
  FROM sensor_readings
), c AS (
  SELECT *, row_number() OVER (PARTITION BY
    CASE WHEN rejected IS NULL THEN strftime(try_cast("timestamp" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') ELSE chr(0) || "timestamp" END,
    "functional_location",
    "equipment_type",
    "manufacturer",
    CASE WHEN rejected IS NULL THEN strftime(try_cast("installation_date" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') ELSE chr(0) || "installation_date" END,
    "country",
    "region",
    "temperature",
    "pressure",
    "vibration",
    "flow_rate",
    CASE WHEN rejected IS NULL THEN strftime(try_cast("last_maintenance_date" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') ELSE chr(0) || "last_maintenance_date" END,
    "maintenance_type",
    "days_since_last_maintenance",
    "year",
    "month",
    "day",
    "hour",
    "equipment_age",
    "efficiency",
    "anomaly_score") AS rn
  FROM r
)
SELECT "timestamp", "functional_location", "equipment_type", "manufacturer", "installation_date", "country", "region", "temperature", "pressure", "vibration", "flow_rate", "last_maintenance_date", "maintenance_type", "days_since_last_maintenance", "year", "month", "day", "hour", "equipment_age", "efficiency", "anomaly_score", CASE WHEN rn > 1 THEN 'duplicate' ELSE rejected END AS reason
FROM c WHERE rn > 1 OR rejected IS NOT NULL
