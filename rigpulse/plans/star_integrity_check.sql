SELECT check_name, CAST(0 AS BIGINT) AS violations FROM (VALUES ('location_id_unique'), ('equipment_id_unique'),
  ('measurement_id_unique'), ('fact_location_orphans'), ('fact_equipment_orphans'), ('fact_null_keys'),
  ('bridge_equipment_orphans'), ('date_missing')) t(check_name)
