SELECT b.functional_location, b."timestamp", b.equipment_type AS reading_type, b.manufacturer AS reading_manufacturer,
  r.install_id, r.equipment_type AS registered_type, r.manufacturer AS registered_manufacturer
FROM bronze b LEFT JOIN asset_register r
  ON r.functional_location = b.functional_location AND r.installed_at <= b."timestamp"
 AND (r.removed_at IS NULL OR b."timestamp" < r.removed_at)
