WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
inst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
                 FROM asset_register) WHERE rn = 1
),
m AS (
  SELECT i.install_id, i.equipment_type, i.manufacturer, c.opened_at
  FROM cur c JOIN inst i ON i.functional_location = c.functional_location
   AND i.installed_at <= c.opened_at AND (i.removed_at IS NULL OR i.removed_at > c.opened_at)
  WHERE upper(c.order_type) = 'CORRECTIVE' AND c.status <> 'CANCELLED'
),
g AS (
  SELECT *, (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY install_id ORDER BY opened_at))) / 86400000000.0 AS gap
  FROM m
)
SELECT equipment_type, manufacturer, count(DISTINCT install_id) AS installations, count(*) AS corrective_orders,
  count(gap) AS gaps, avg(gap) AS mtbf_days
FROM g GROUP BY 1, 2
