-- Readings above the rated limits of the installed model, per installation and measure.
WITH units AS (
  SELECT *, row_number() OVER (PARTITION BY functional_location, equipment_type, manufacturer, installed_at ORDER BY install_id) AS rn
  FROM asset_register
), m AS (
  SELECT upper(trim(equipment_type)) AS et, upper(trim(manufacturer)) AS mf, min(max_temperature) AS lt, min(max_pressure) AS lp,
    min(max_vibration) AS lv, min(max_flow_rate) AS lf
  FROM equipment_models GROUP BY 1, 2
), r AS (SELECT DISTINCT * FROM bronze),
j AS (
  SELECT u.install_id, u.functional_location, r."timestamp" AS ts, r.temperature, r.pressure, r.vibration, r.flow_rate, lt, lp, lv, lf
  FROM r JOIN units u ON u.rn = 1 AND u.functional_location = r.functional_location AND u.installed_at <= r."timestamp"
    AND (u.removed_at IS NULL OR r."timestamp" < u.removed_at)
  JOIN m ON et = upper(trim(u.equipment_type)) AND mf = upper(trim(u.manufacturer))
), l AS (
  SELECT install_id, functional_location, ts, 'temperature' AS measure, temperature AS v, lt AS rated_limit FROM j
  UNION ALL SELECT install_id, functional_location, ts, 'pressure', pressure, lp FROM j
  UNION ALL SELECT install_id, functional_location, ts, 'vibration', vibration, lv FROM j
  UNION ALL SELECT install_id, functional_location, ts, 'flow_rate', flow_rate, lf FROM j
)
SELECT install_id, functional_location, measure, rated_limit, count(*) AS readings, count(*) FILTER (WHERE v > rated_limit) AS exceedances,
  max(v) AS worst_value, min(ts) FILTER (WHERE v > rated_limit) AS first_exceeded, max(ts) FILTER (WHERE v > rated_limit) AS last_exceeded
FROM l WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE v > rated_limit) > 0
