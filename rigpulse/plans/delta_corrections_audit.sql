WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY functional_location, "timestamp"
    ORDER BY temperature DESC NULLS LAST, pressure DESC NULLS LAST, vibration DESC NULLS LAST, flow_rate DESC NULLS LAST) AS rn
  FROM bronze) WHERE rn = 1
), w AS (
  SELECT *, max(delivered_at) OVER (PARTITION BY functional_location, "timestamp") AS latest FROM delivery
), n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY functional_location, "timestamp"
    ORDER BY temperature DESC NULLS LAST, pressure DESC NULLS LAST, vibration DESC NULLS LAST, flow_rate DESC NULLS LAST) AS rn
  FROM w WHERE delivered_at = latest) WHERE rn = 1
), v AS (
  SELECT functional_location, "timestamp", count(*) AS versions FROM (
    SELECT DISTINCT * EXCLUDE (delivered_at, delivery_id) FROM delivery) GROUP BY 1, 2
)
SELECT o.functional_location, o."timestamp", o.temperature AS old_temperature, n.temperature AS new_temperature,
  o.pressure AS old_pressure, n.pressure AS new_pressure, o.vibration AS old_vibration, n.vibration AS new_vibration,
  o.flow_rate AS old_flow_rate, n.flow_rate AS new_flow_rate, n.delivered_at, v.versions
FROM o JOIN n USING (functional_location, "timestamp") JOIN v USING (functional_location, "timestamp")
WHERE o.temperature IS DISTINCT FROM n.temperature OR o.pressure IS DISTINCT FROM n.pressure
   OR o.vibration IS DISTINCT FROM n.vibration OR o.flow_rate IS DISTINCT FROM n.flow_rate
