SELECT install_id, functional_location, equipment_type, manufacturer, serial_number, installed_at, removed_at,
  site_code, country, region, registrations
FROM (
  SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn,
    count(*) OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at) AS registrations
  FROM asset_register
) WHERE rn = 1
