SELECT equipment_type,
  count(*) FILTER (WHERE equipment_status = 'NORMAL' AND maintenance_needed = 'NO') AS normal_no,
  count(*) FILTER (WHERE equipment_status = 'NORMAL' AND maintenance_needed = 'YES') AS normal_yes,
  count(*) FILTER (WHERE equipment_status = 'WARNING' AND maintenance_needed = 'NO') AS warning_no,
  count(*) FILTER (WHERE equipment_status = 'WARNING' AND maintenance_needed = 'YES') AS warning_yes,
  count(*) AS total
FROM silver GROUP BY 1
