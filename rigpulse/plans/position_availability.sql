-- Overlapping down periods of a position are merged into stretches by the latest end seen so far.
WITH d AS (SELECT DISTINCT order_id, revision, functional_location, order_type, status, updated_at FROM maintenance_orders),
p AS (
  SELECT order_id, status, updated_at AS s, coalesce(lead(updated_at) OVER (PARTITION BY order_id ORDER BY revision), TIMESTAMP '9999-01-01') AS e
  FROM d
), top AS (
  SELECT order_id, functional_location FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d)
  WHERE rn = 1 AND upper(order_type) = 'CORRECTIVE' AND status <> 'CANCELLED'
), months AS (SELECT * FROM (VALUES (DATE '2024-01-01', DATE '2024-02-01'), (DATE '2024-02-01', DATE '2024-03-01'), (DATE '2024-03-01', DATE '2024-04-01')) v(m, n)),
c AS (
  SELECT functional_location, m, greatest(s, CAST(m AS TIMESTAMP)) AS s, least(e, CAST(n AS TIMESTAMP)) AS e
  FROM p JOIN top USING (order_id) JOIN months ON s < CAST(n AS TIMESTAMP) AND e > CAST(m AS TIMESTAMP)
  WHERE status IN ('OPEN', 'IN_PROGRESS') AND s < e
), g AS (
  SELECT *, max(e) OVER (PARTITION BY functional_location, m ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c
), per AS (
  SELECT functional_location, m, count(*) FILTER (WHERE seen IS NULL OR s > seen) AS stops,
    sum(greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(seen, s))))) / 3600000000.0 AS h
  FROM g GROUP BY 1, 2
)
SELECT r.functional_location, months.m AS month_start, coalesce(h, 0.0) AS down_hours, coalesce(stops, 0) AS stops,
  1 - coalesce(h, 0.0) / (24.0 * (n - months.m)) AS availability
FROM (SELECT DISTINCT functional_location FROM asset_register) r CROSS JOIN months
LEFT JOIN per ON per.functional_location = r.functional_location AND per.m = months.m
