WITH u AS (
  SELECT install_id, functional_location, equipment_type, manufacturer,
    greatest(installed_at, TIMESTAMP '2023-12-01') AS s, least(coalesce(removed_at, TIMESTAMP '2024-04-01'), TIMESTAMP '2024-04-01') AS e
  FROM (
    SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
    FROM asset_register
  ) WHERE rn = 1 AND s < e
), f AS (
  SELECT functional_location, opened_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders)
  WHERE rn = 1 AND upper(order_type) = 'CORRECTIVE' AND status <> 'CANCELLED'
), x AS (
  SELECT u.*, (SELECT min(opened_at) FROM f WHERE f.functional_location = u.functional_location AND opened_at >= s AND opened_at < e) AS failed
  FROM u
), d AS (
  SELECT equipment_type, manufacturer, CAST(coalesce(failed, e) AS DATE) - CAST(s AS DATE) AS day, count(failed) AS failures, count(*) AS units
  FROM x GROUP BY ALL
), r AS (
  SELECT *, sum(units) OVER (PARTITION BY equipment_type, manufacturer ORDER BY day DESC) AS at_risk FROM d
), p AS (
  SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY equipment_type, manufacturer ORDER BY day) AS survival FROM r
)
SELECT equipment_type, manufacturer, day, at_risk, failures, survival FROM p WHERE failures > 0
