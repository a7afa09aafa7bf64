WITH long AS (
  SELECT functional_location, "timestamp", 'temperature' AS sensor, temperature AS value FROM silver
  UNION ALL SELECT functional_location, "timestamp", 'pressure', pressure FROM silver
  UNION ALL SELECT functional_location, "timestamp", 'vibration', vibration FROM silver
  UNION ALL SELECT functional_location, "timestamp", 'flow_rate', flow_rate FROM silver
), present AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT functional_location, sensor, avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n FROM present GROUP BY 1, 2)
SELECT p.functional_location, p."timestamp", p.sensor, p.value, (p.value - s.m) / s.sd AS zscore
FROM present p JOIN s USING (functional_location, sensor)
WHERE s.sd > 0 AND s.n >= 10 AND abs((p.value - s.m) / s.sd) > 3
