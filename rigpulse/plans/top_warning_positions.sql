WITH c AS (
  SELECT functional_location, count(*) FILTER (WHERE equipment_status = 'WARNING') AS warnings, count(*) AS readings,
    max("timestamp") FILTER (WHERE equipment_status = 'WARNING') AS last_warning
  FROM silver GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY warnings DESC, functional_location) AS INTEGER) AS rank,
  functional_location, warnings, readings, last_warning
FROM c WHERE warnings > 0 ORDER BY warnings DESC, functional_location LIMIT 20
