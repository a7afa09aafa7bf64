SELECT country, region,
  CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  count(*) AS readings, count(*) FILTER (WHERE equipment_status = 'WARNING') AS warnings,
  count(DISTINCT functional_location) AS positions
FROM silver GROUP BY ROLLUP (country, region)
