SELECT functional_location, count(*) AS approx_readings FROM bronze GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze)
