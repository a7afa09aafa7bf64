-- Per closed work order: readings of its position on the 7 UTC calendar days before and the 7 after the closing
-- day (the closing day itself excluded), with mean temperature and vibration (NaN skipped) and warning share.
WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
closed AS (
  SELECT order_id, functional_location, upper(order_type) AS order_type, closed_at, CAST(closed_at AS DATE) AS cday
  FROM cur WHERE status = 'CLOSED' AND closed_at IS NOT NULL
),
r AS (
  SELECT functional_location, CAST("timestamp" AS DATE) AS day,
    CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
    CASE WHEN NOT isnan(vibration) THEN vibration END AS v,
    equipment_status = 'WARNING' AS warn
  FROM silver
),
sides AS (
  SELECT c.order_id,
    count(*) FILTER (WHERE r.day < c.cday) AS b_n, avg(r.t) FILTER (WHERE r.day < c.cday) AS b_t,
    avg(r.v) FILTER (WHERE r.day < c.cday) AS b_v, count(*) FILTER (WHERE r.day < c.cday AND r.warn) AS b_w,
    count(*) FILTER (WHERE r.day > c.cday) AS a_n, avg(r.t) FILTER (WHERE r.day > c.cday) AS a_t,
    avg(r.v) FILTER (WHERE r.day > c.cday) AS a_v, count(*) FILTER (WHERE r.day > c.cday AND r.warn) AS a_w
  FROM closed c JOIN r ON r.functional_location = c.functional_location
    AND r.day BETWEEN c.cday - INTERVAL 7 DAY AND c.cday + INTERVAL 7 DAY AND r.day <> c.cday
  GROUP BY c.order_id
)
SELECT c.order_id, c.functional_location, c.order_type, c.closed_at,
  coalesce(s.b_n, 0) AS before_readings, s.b_t AS before_avg_temperature, s.b_v AS before_avg_vibration,
  CASE WHEN coalesce(s.b_n, 0) > 0 THEN s.b_w / s.b_n END AS before_warning_share,
  coalesce(s.a_n, 0) AS after_readings, s.a_t AS after_avg_temperature, s.a_v AS after_avg_vibration,
  CASE WHEN coalesce(s.a_n, 0) > 0 THEN s.a_w / s.a_n END AS after_warning_share
FROM closed c LEFT JOIN sides s USING (order_id)
