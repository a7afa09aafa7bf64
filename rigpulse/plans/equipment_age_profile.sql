WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY functional_location ORDER BY "timestamp" DESC, equipment_age_days,
      (maintenance_needed = 'YES') DESC, equipment_type) AS rn
    FROM silver
  ) WHERE rn = 1
)
SELECT equipment_type, CAST(greatest(floor(equipment_age_days / 365), 0) AS INTEGER) AS age_band,
  count(*) AS positions, count(*) FILTER (WHERE maintenance_needed = 'YES') AS needing_maintenance
FROM latest GROUP BY 1, 2
