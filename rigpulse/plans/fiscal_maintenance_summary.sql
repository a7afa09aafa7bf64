SELECT CAST(CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year,
  CAST(floor(((month(d) + 8) % 12) / 3) + 1 AS INTEGER) AS fiscal_quarter,
  maintenance_needed, count(*) AS readings, count(DISTINCT functional_location) AS positions,
  avg(equipment_age_days)::DOUBLE AS avg_equipment_age_days
FROM (SELECT *, CAST(last_maintenance_date AS DATE) AS d FROM silver)
GROUP BY 1, 2, 3
