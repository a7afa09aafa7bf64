WITH d AS (SELECT functional_location, "timestamp", temperature FROM (SELECT DISTINCT * FROM silver))
SELECT a.functional_location, a."timestamp", a.temperature,
  (SELECT avg(CASE WHEN NOT isnan(b.temperature) THEN b.temperature END) FROM d b
    WHERE b.functional_location = a.functional_location AND b."timestamp" <= a."timestamp"
      AND b."timestamp" > a."timestamp" - INTERVAL 24 HOUR) AS avg_temperature_24h,
  (SELECT count(*) FROM d b
    WHERE b.functional_location = a.functional_location AND b."timestamp" <= a."timestamp"
      AND b."timestamp" > a."timestamp" - INTERVAL 24 HOUR) AS readings_24h
FROM d a
