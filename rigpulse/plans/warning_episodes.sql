WITH w AS (SELECT DISTINCT * FROM silver WHERE equipment_status = 'WARNING'),
g AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY functional_location ORDER BY "timestamp") AS prev_ts FROM w
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 6 * 3600000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY functional_location ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM g
)
SELECT functional_location, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*) AS warnings,
  max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature,
  max(CASE WHEN NOT isnan(vibration) THEN vibration END) AS max_vibration
FROM s GROUP BY functional_location, ep
