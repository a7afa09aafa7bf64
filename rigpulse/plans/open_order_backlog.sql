WITH d AS (SELECT DISTINCT * FROM maintenance_orders),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM d) WHERE rn = 1),
hist AS (
  SELECT order_id, revision, status, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY order_id ORDER BY revision) AS valid_to
  FROM (SELECT DISTINCT order_id, revision, status, updated_at FROM d)
),
days AS (SELECT CAST(r AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(r)),
sites AS (SELECT DISTINCT ON (functional_location) functional_location, site_code FROM asset_register ORDER BY functional_location, install_id),
open_at AS (
  SELECT days.day, h.order_id FROM days JOIN hist h
    ON h.valid_from <= CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
   AND (h.valid_to IS NULL OR CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND < h.valid_to)
  WHERE h.status IN ('OPEN', 'IN_PROGRESS')
)
SELECT coalesce(s.site_code, 'UNKNOWN') AS site_code, o.day, count(*) AS open_orders,
  count(*) FILTER (WHERE c.priority = 1) AS high_priority
FROM open_at o JOIN cur c USING (order_id) LEFT JOIN sites s ON s.functional_location = c.functional_location
GROUP BY 1, 2
