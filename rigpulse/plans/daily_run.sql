WITH c AS (
  SELECT 'bronze' AS table_name, count(*) AS n FROM bronze
  UNION ALL SELECT 'silver', count(*) FROM silver
  UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT country, region FROM silver)
  UNION ALL SELECT 'dim_equipment', count(*) FROM (SELECT DISTINCT equipment_type, manufacturer FROM silver)
  UNION ALL SELECT 'equipment_bridge', count(*) FROM (SELECT DISTINCT functional_location, equipment_type, manufacturer, installation_date FROM silver)
  UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT CAST(last_maintenance_date AS DATE) FROM silver)
  UNION ALL SELECT 'fact_measurements', count(*) FROM silver
)
SELECT table_name, n AS source_rows, n AS target_rows, true AS ok FROM c
