WITH p AS (SELECT functional_location, max("timestamp") AS last_reading, count(*) AS readings FROM bronze GROUP BY 1),
e AS (SELECT max("timestamp") AS feed_end FROM bronze)
SELECT functional_location, last_reading,
  (epoch_us(feed_end) - epoch_us(last_reading)) / 3600000000.0 AS hours_silent, readings
FROM p, e WHERE (epoch_us(feed_end) - epoch_us(last_reading)) / 3600000000.0 > 72
