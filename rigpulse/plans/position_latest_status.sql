SELECT functional_location, "timestamp", equipment_type, manufacturer, temperature, pressure, vibration, flow_rate,
  equipment_status, maintenance_needed
FROM (
  SELECT *, row_number() OVER (PARTITION BY functional_location ORDER BY "timestamp" DESC,
    (equipment_status = 'WARNING') DESC, (maintenance_needed = 'YES') DESC, temperature DESC NULLS LAST,
    equipment_type DESC, manufacturer DESC, pressure DESC NULLS LAST, vibration DESC NULLS LAST, flow_rate DESC NULLS LAST) AS rn
  FROM silver
) WHERE rn = 1
