-- Readings per equipment type and maintenance flag over silver.
SELECT equipment_type, maintenance_needed, count(*) AS readings FROM silver GROUP BY equipment_type, maintenance_needed
