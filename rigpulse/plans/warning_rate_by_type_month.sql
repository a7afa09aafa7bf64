SELECT equipment_type, manufacturer, CAST(date_trunc('month', "timestamp") AS DATE) AS month_start, count(*) AS readings,
  avg(CASE WHEN equipment_status = 'WARNING' THEN 1.0 ELSE 0.0 END)::DOUBLE AS warning_rate,
  avg(CASE WHEN maintenance_needed = 'YES' THEN 1.0 ELSE 0.0 END)::DOUBLE AS maintenance_rate
FROM silver GROUP BY 1, 2, 3
