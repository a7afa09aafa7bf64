WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY functional_location, "timestamp"
    ORDER BY temperature DESC NULLS LAST, pressure DESC NULLS LAST, vibration DESC NULLS LAST, flow_rate DESC NULLS LAST) AS rn
  FROM silver WHERE equipment_status = 'WARNING') WHERE rn = 1
)
SELECT functional_location, "timestamp", temperature, pressure, vibration, flow_rate,
  CASE WHEN temperature > 100 THEN 'temperature' WHEN pressure > 400 THEN 'pressure'
       WHEN vibration > 8 THEN 'vibration' WHEN flow_rate > 1000 THEN 'flow_rate' END AS cause
FROM w
