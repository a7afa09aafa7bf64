WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
places AS (SELECT DISTINCT ON (functional_location) functional_location, country, region FROM asset_register ORDER BY functional_location, install_id)
SELECT coalesce(p.country, 'UNKNOWN') AS country, coalesce(p.region, 'UNKNOWN') AS region,
  CAST(date_trunc('month', c.closed_at) AS DATE) AS month_start, upper(c.order_type) AS order_type,
  count(*) AS orders, coalesce(sum(c.cost), 0)::DOUBLE AS total_cost, count(c.cost) AS costed_orders,
  CASE WHEN count(c.cost) > 0 THEN coalesce(sum(c.cost), 0) / count(c.cost) END AS avg_cost
FROM cur c LEFT JOIN places p USING (functional_location)
WHERE c.status = 'CLOSED' GROUP BY 1, 2, 3, 4
