-- Corrective orders, without cancelled ones, opened within 30 days after the latest earlier closing (strictly before the opening) of a
-- corrective order at the same position; ties on the closing time go to the greatest order id.
WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
corr AS (SELECT * FROM cur WHERE upper(order_type) = 'CORRECTIVE' AND status <> 'CANCELLED'),
closed AS (SELECT functional_location, order_id, closed_at FROM corr WHERE status = 'CLOSED' AND closed_at IS NOT NULL),
pairs AS (
  SELECT o.functional_location, o.order_id, o.opened_at, c.order_id AS previous_order_id, c.closed_at AS previous_closed_at,
    row_number() OVER (PARTITION BY o.order_id ORDER BY c.closed_at DESC, c.order_id DESC) AS rn
  FROM corr o JOIN closed c ON c.functional_location = o.functional_location AND c.closed_at < o.opened_at
)
SELECT functional_location, order_id, opened_at, previous_order_id, previous_closed_at,
  (epoch_us(opened_at) - epoch_us(previous_closed_at)) / 86400000000.0 AS days_since_previous
FROM pairs
WHERE rn = 1 AND (epoch_us(opened_at) - epoch_us(previous_closed_at)) / 86400000000.0 <= 30
