WITH h AS (
  SELECT trim(country) AS country, trim(region) AS region, trim(equipment_type) AS equipment_type,
    CAST("timestamp" AS DATE) AS day, extract(hour FROM "timestamp") AS hour, avg(temperature) AS t
  FROM (SELECT DISTINCT * FROM bronze) WHERE isfinite(temperature) GROUP BY ALL
), d AS (
  SELECT a.country, a.region, a.equipment_type, a.day, b.day AS other, sqrt(avg((a.t - b.t) ** 2)) AS distance
  FROM h a JOIN h b ON a.country = b.country AND a.region = b.region AND a.equipment_type = b.equipment_type
    AND a.hour = b.hour AND a.day <> b.day
  GROUP BY ALL HAVING count(*) >= 12
), n AS (SELECT *, row_number() OVER (PARTITION BY country, region, equipment_type, day ORDER BY distance, other) AS rn FROM d),
c AS (SELECT country, region, equipment_type, day, count(*) AS hours FROM h GROUP BY ALL)
SELECT n.country, n.region, n.equipment_type, n.day AS reading_date, c.hours, n.other AS nearest_date, n.distance
FROM n JOIN c USING (country, region, equipment_type, day) WHERE rn = 1
