SELECT d AS "date", CAST(year(d) AS INTEGER) AS "year", CAST(month(d) AS INTEGER) AS "month",
  CAST(day(d) AS INTEGER) AS "day", CAST(quarter(d) AS INTEGER) AS quarter,
  strftime(d, '%B') AS month_name, strftime(d, '%a') AS day_of_week,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_number, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS fiscal_year,
  CASE WHEN month(d) >= 4 THEN (month(d) - 4) / 3.0 + 1 ELSE (month(d) + 8) / 3.0 END AS fiscal_quarter
FROM (SELECT DISTINCT CAST(last_maintenance_date AS DATE) AS d FROM silver)
