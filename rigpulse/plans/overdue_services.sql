-- Units in place on 2024-04-01 whose last service is older than their model's interval.
WITH o AS (
  SELECT functional_location, closed_at, status, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders
), served AS (
  SELECT functional_location, CAST(last_maintenance_date AS DATE) AS day FROM bronze
  UNION ALL SELECT functional_location, CAST(closed_at AS DATE) FROM o WHERE rn = 1 AND status = 'CLOSED'
), units AS (
  SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
  FROM asset_register
), m AS (
  SELECT upper(trim(equipment_type)) AS et, upper(trim(manufacturer)) AS mf, min(service_interval_days) AS service_interval_days
  FROM equipment_models GROUP BY 1, 2
), u AS (
  SELECT install_id, functional_location, equipment_type, manufacturer, service_interval_days,
    greatest(CAST(installed_at AS DATE), coalesce(
      (SELECT max(day) FROM served s WHERE s.functional_location = units.functional_location AND day < DATE '2024-04-01'),
      DATE '1900-01-01')) AS last_service
  FROM units JOIN m ON et = upper(trim(equipment_type)) AND mf = upper(trim(manufacturer))
  WHERE rn = 1 AND installed_at < TIMESTAMP '2024-04-01' AND (removed_at IS NULL OR removed_at >= TIMESTAMP '2024-04-01')
)
SELECT install_id, functional_location, equipment_type, manufacturer, last_service, service_interval_days,
  DATE '2024-04-01' - last_service - service_interval_days AS days_overdue
FROM u WHERE DATE '2024-04-01' - last_service > service_interval_days
