-- One row per feed column: rows, NULLs (NaN counts for doubles), malformed and distinct values.
SELECT 'timestamp' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls, count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL, false)) AS malformed, count(DISTINCT "timestamp") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'functional_location' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "functional_location" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "functional_location") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'equipment_type' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "equipment_type" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "equipment_type") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'manufacturer' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "manufacturer" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "manufacturer") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'installation_date' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "installation_date" IS NULL) AS nulls, count(*) FILTER (WHERE "installation_date" IS NOT NULL AND NOT coalesce(regexp_full_match("installation_date", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("installation_date" AS TIMESTAMP) IS NOT NULL, false)) AS malformed, count(DISTINCT "installation_date") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'country' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "country" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "country") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'region' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "region" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "region") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "temperature" IS NULL) AS nulls, count(*) FILTER (WHERE "temperature" IS NOT NULL AND (CASE WHEN regexp_full_match(trim("temperature"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("temperature") AS DOUBLE) END IS NULL OR isnan(CASE WHEN regexp_full_match(trim("temperature"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("temperature") AS DOUBLE) END))) AS malformed, count(DISTINCT "temperature") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'pressure' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "pressure" IS NULL) AS nulls, count(*) FILTER (WHERE "pressure" IS NOT NULL AND (CASE WHEN regexp_full_match(trim("pressure"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("pressure") AS DOUBLE) END IS NULL OR isnan(CASE WHEN regexp_full_match(trim("pressure"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("pressure") AS DOUBLE) END))) AS malformed, count(DISTINCT "pressure") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'vibration' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "vibration" IS NULL) AS nulls, count(*) FILTER (WHERE "vibration" IS NOT NULL AND (CASE WHEN regexp_full_match(trim("vibration"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("vibration") AS DOUBLE) END IS NULL OR isnan(CASE WHEN regexp_full_match(trim("vibration"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("vibration") AS DOUBLE) END))) AS malformed, count(DISTINCT "vibration") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'flow_rate' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "flow_rate" IS NULL) AS nulls, count(*) FILTER (WHERE "flow_rate" IS NOT NULL AND (CASE WHEN regexp_full_match(trim("flow_rate"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("flow_rate") AS DOUBLE) END IS NULL OR isnan(CASE WHEN regexp_full_match(trim("flow_rate"), '(?i)[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') THEN try_cast(trim("flow_rate") AS DOUBLE) END))) AS malformed, count(DISTINCT "flow_rate") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'last_maintenance_date' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "last_maintenance_date" IS NULL) AS nulls, count(*) FILTER (WHERE "last_maintenance_date" IS NOT NULL AND NOT coalesce(regexp_full_match("last_maintenance_date", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') AND try_cast("last_maintenance_date" AS TIMESTAMP) IS NOT NULL, false)) AS malformed, count(DISTINCT "last_maintenance_date") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'maintenance_type' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "maintenance_type" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "maintenance_type") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'days_since_last_maintenance' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "days_since_last_maintenance" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "days_since_last_maintenance") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'year' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "year" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "year") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'month' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "month" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "month") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'day' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "day" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "day") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'hour' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "hour" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "hour") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'equipment_age' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "equipment_age" IS NULL) AS nulls, 0 AS malformed, count(DISTINCT "equipment_age") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'efficiency' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "efficiency" IS NULL OR isnan("efficiency")) AS nulls, 0 AS malformed, count(DISTINCT "efficiency") AS distinct_values FROM sensor_readings
UNION ALL
SELECT 'anomaly_score' AS column_name, count(*) AS "rows", count(*) FILTER (WHERE "anomaly_score" IS NULL OR isnan("anomaly_score")) AS nulls, 0 AS malformed, count(DISTINCT "anomaly_score") AS distinct_values FROM sensor_readings
