WITH g AS (
  SELECT functional_location, equipment_type, manufacturer, installation_date,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings
  FROM bronze GROUP BY 1, 2, 3, 4
)
SELECT *, last_seen = max(last_seen) OVER (PARTITION BY functional_location) AS is_current FROM g
