WITH o AS (
  SELECT functional_location, "timestamp",
    lag("timestamp") OVER (PARTITION BY functional_location ORDER BY "timestamp") AS prev
  FROM bronze
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev >= INTERVAL 2 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY functional_location ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT functional_location, min("timestamp") AS session_start, max("timestamp") + INTERVAL 2 HOUR AS session_end,
  count(*) AS readings
FROM s GROUP BY functional_location, sid
