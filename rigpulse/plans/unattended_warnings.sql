WITH w AS (SELECT DISTINCT * FROM silver WHERE equipment_status = 'WARNING'),
g AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY functional_location ORDER BY "timestamp") AS prev_ts FROM w
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us("timestamp") - epoch_us(prev_ts) > 6 * 3600000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY functional_location ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM g
),
ep AS (
  SELECT functional_location, min("timestamp") AS episode_start, max("timestamp") AS episode_end, count(*) AS warnings
  FROM s GROUP BY functional_location, ep
), o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders)
  WHERE rn = 1 AND status <> 'CANCELLED'
)
SELECT functional_location, episode_start, episode_end, warnings,
  (SELECT max(closed_at) FROM o WHERE o.functional_location = ep.functional_location AND closed_at < episode_start) AS last_closed_at
FROM ep WHERE episode_end + INTERVAL 72 HOUR <= TIMESTAMP '2024-04-01 00:00:00' AND NOT EXISTS (
  SELECT 1 FROM o WHERE o.functional_location = ep.functional_location AND opened_at <= episode_end + INTERVAL 72 HOUR
    AND (closed_at IS NULL OR closed_at >= episode_start))
