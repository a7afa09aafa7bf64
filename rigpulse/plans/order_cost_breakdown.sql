-- Cost of closed orders per model and order type, labour and parts apart.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders)
  WHERE rn = 1 AND status = 'CLOSED'
), units AS (
  SELECT functional_location, equipment_type, manufacturer, installed_at, max(removed_at) AS removed_at, min(install_id) AS install_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
    FROM asset_register
  ) WHERE rn = 1 GROUP BY 1, 2, 3, 4
), owner AS (
  SELECT order_id, u.equipment_type, u.manufacturer,
    row_number() OVER (PARTITION BY order_id ORDER BY u.installed_at DESC, u.install_id) AS rn
  FROM o JOIN units u ON u.functional_location = o.functional_location AND u.installed_at <= o.opened_at
    AND (u.removed_at IS NULL OR u.removed_at > o.opened_at)
), l AS (
  SELECT order_id, upper(trim(kind)) AS kind, CASE WHEN isnan(quantity) THEN 0 ELSE quantity END AS hours,
    CASE WHEN quantity IS NULL OR unit_price IS NULL OR isnan(quantity) OR isnan(unit_price) THEN 0 ELSE quantity * unit_price END AS amount
  FROM order_lines
), b AS (
  SELECT order_id, sum(hours) FILTER (WHERE kind = 'LABOUR') AS h, sum(amount) FILTER (WHERE kind = 'LABOUR') AS lc,
    sum(amount) FILTER (WHERE kind = 'PART') AS pc
  FROM l GROUP BY 1
)
SELECT coalesce(w.equipment_type, 'UNKNOWN') AS equipment_type, coalesce(w.manufacturer, 'UNKNOWN') AS manufacturer,
  upper(o.order_type) AS order_type, count(*) AS orders, coalesce(sum(h), 0.0) AS labour_hours, coalesce(sum(lc), 0.0) AS labour_cost,
  coalesce(sum(pc), 0.0) AS parts_cost, coalesce(sum(cost) FILTER (WHERE NOT isnan(cost)), 0.0) AS order_total
FROM o LEFT JOIN (SELECT * FROM owner WHERE rn = 1) w USING (order_id) LEFT JOIN b USING (order_id)
GROUP BY 1, 2, 3
