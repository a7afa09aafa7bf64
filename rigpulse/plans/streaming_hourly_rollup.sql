SELECT functional_location, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
  time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
  avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temperature,
  max(CASE WHEN NOT isnan(vibration) THEN vibration END) AS max_vibration
FROM bronze GROUP BY 1, 2, 3
