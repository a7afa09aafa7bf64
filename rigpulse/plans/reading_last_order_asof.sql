WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
b AS (SELECT *, row_number() OVER () AS rid FROM bronze),
p AS (
  SELECT b.rid, b.functional_location, b."timestamp", o.order_id, upper(o.order_type) AS order_type, o.opened_at,
    row_number() OVER (PARTITION BY b.rid ORDER BY o.opened_at DESC NULLS LAST, o.order_id DESC) AS rn
  FROM b LEFT JOIN cur o ON o.functional_location = b.functional_location AND o.opened_at <= b."timestamp"
)
SELECT functional_location, "timestamp", order_id, order_type, opened_at,
  (epoch_us("timestamp") - epoch_us(opened_at)) / 3600000000.0 AS hours_since_order
FROM p WHERE rn = 1
