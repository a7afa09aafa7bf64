WITH w AS (
  SELECT equipment_type, temperature,
    to_timestamp(floor(epoch("timestamp") / 900) * 900 - k * 900) AS window_start
  FROM bronze, (SELECT unnest([0, 1, 2, 3]) AS k)
)
SELECT equipment_type, CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_start AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
  count(*) AS readings, avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temperature
FROM w GROUP BY 1, 2, 3
