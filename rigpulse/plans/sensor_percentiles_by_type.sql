WITH long AS (
  SELECT equipment_type, 'temperature' AS sensor, temperature AS value FROM bronze
  UNION ALL SELECT equipment_type, 'pressure', pressure FROM bronze
  UNION ALL SELECT equipment_type, 'vibration', vibration FROM bronze
  UNION ALL SELECT equipment_type, 'flow_rate', flow_rate FROM bronze
), present AS (
  SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)
), ranked AS (
  SELECT equipment_type, sensor, value,
    row_number() OVER (PARTITION BY equipment_type, sensor ORDER BY value) AS r,
    count(*) OVER (PARTITION BY equipment_type, sensor) AS n
  FROM present
)
SELECT t.equipment_type, t.sensor, t."values",
  (SELECT min(value) FROM ranked q WHERE q.equipment_type = t.equipment_type AND q.sensor = t.sensor AND q.r * 100 >= q.n * 50) AS p50,
  (SELECT min(value) FROM ranked q WHERE q.equipment_type = t.equipment_type AND q.sensor = t.sensor AND q.r * 100 >= q.n * 95) AS p95,
  (SELECT min(value) FROM ranked q WHERE q.equipment_type = t.equipment_type AND q.sensor = t.sensor AND q.r * 100 >= q.n * 99) AS p99
FROM (SELECT equipment_type, sensor, count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS "values"
      FROM long GROUP BY 1, 2) t
