WITH l AS (
  SELECT country, region, row_number() OVER (ORDER BY country NULLS FIRST, region NULLS FIRST) - 1 AS location_id
  FROM (SELECT DISTINCT country, region FROM silver)
), e AS (
  SELECT equipment_type, manufacturer,
    row_number() OVER (ORDER BY equipment_type NULLS FIRST, manufacturer NULLS FIRST) - 1 AS equipment_id
  FROM (SELECT DISTINCT equipment_type, manufacturer FROM silver)
), b AS (
  SELECT DISTINCT x.functional_location, e.equipment_id, x.installation_date
  FROM (SELECT DISTINCT functional_location, equipment_type, manufacturer, installation_date FROM silver) x
  LEFT JOIN e ON x.equipment_type = e.equipment_type AND x.manufacturer = e.manufacturer
), bp AS (
  SELECT functional_location, equipment_id FROM b
), k AS (
  SELECT s.*, bp.equipment_id, l.location_id FROM silver s
  LEFT JOIN l ON s.country = l.country AND s.region = l.region
  LEFT JOIN bp ON s.functional_location = bp.functional_location
), f AS (
  SELECT row_number() OVER (ORDER BY
    functional_location NULLS FIRST, equipment_id NULLS FIRST, location_id NULLS FIRST, temperature NULLS FIRST, pressure NULLS FIRST,
    vibration NULLS FIRST, flow_rate NULLS FIRST, equipment_age_days NULLS FIRST, equipment_status NULLS FIRST,
    maintenance_needed NULLS FIRST, last_maintenance_date NULLS FIRST) - 1 AS measurement_id,
    functional_location, equipment_id, location_id, temperature, pressure, vibration, flow_rate,
    equipment_age_days, equipment_status, maintenance_needed, last_maintenance_date
  FROM k
)
SELECT * FROM f
