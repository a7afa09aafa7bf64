WITH d AS (SELECT DISTINCT order_id, revision, status, updated_at FROM maintenance_orders)
SELECT order_id, revision, status, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY order_id ORDER BY revision) AS valid_to,
  revision = max(revision) OVER (PARTITION BY order_id) AS is_current
FROM d
