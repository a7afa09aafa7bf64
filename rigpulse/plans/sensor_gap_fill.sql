-- Missing sensor values (NULL or NaN) filled by straight-line interpolation in time between the latest
-- present value before and the earliest after, at the same position (per-time means); identical rows collapsed.
WITH r AS (
  SELECT DISTINCT * FROM bronze
), per_time AS (
  SELECT functional_location, "timestamp",
    avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS m_temperature,
    avg(CASE WHEN NOT isnan(pressure) THEN pressure END) AS m_pressure,
    avg(CASE WHEN NOT isnan(vibration) THEN vibration END) AS m_vibration,
    avg(CASE WHEN NOT isnan(flow_rate) THEN flow_rate END) AS m_flow_rate
  FROM r GROUP BY functional_location, "timestamp"
), nb AS (
  SELECT functional_location, "timestamp",
    last_value(CASE WHEN m_temperature IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_temperature} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_temperature,
    first_value(CASE WHEN m_temperature IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_temperature} END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_temperature,
    last_value(CASE WHEN m_pressure IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_pressure} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_pressure,
    first_value(CASE WHEN m_pressure IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_pressure} END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_pressure,
    last_value(CASE WHEN m_vibration IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_vibration} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_vibration,
    first_value(CASE WHEN m_vibration IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_vibration} END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_vibration,
    last_value(CASE WHEN m_flow_rate IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_flow_rate} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_flow_rate,
    first_value(CASE WHEN m_flow_rate IS NOT NULL THEN {'t': epoch_us("timestamp"), 'v': m_flow_rate} END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_flow_rate
  FROM per_time
  WINDOW w AS (PARTITION BY functional_location ORDER BY "timestamp")
)
SELECT
  r."timestamp",
  r.functional_location,
  r.equipment_type,
  r.manufacturer,
  r.installation_date,
  r.country,
  r.region,
  CASE WHEN (r.temperature IS NULL OR isnan(r.temperature)) THEN CASE WHEN (p_temperature IS NOT NULL AND n_temperature IS NOT NULL) THEN p_temperature.v + (n_temperature.v - p_temperature.v) * (epoch_us(r."timestamp") - p_temperature.t) / (n_temperature.t - p_temperature.t) END ELSE r.temperature END AS temperature,
  CASE WHEN (r.pressure IS NULL OR isnan(r.pressure)) THEN CASE WHEN (p_pressure IS NOT NULL AND n_pressure IS NOT NULL) THEN p_pressure.v + (n_pressure.v - p_pressure.v) * (epoch_us(r."timestamp") - p_pressure.t) / (n_pressure.t - p_pressure.t) END ELSE r.pressure END AS pressure,
  CASE WHEN (r.vibration IS NULL OR isnan(r.vibration)) THEN CASE WHEN (p_vibration IS NOT NULL AND n_vibration IS NOT NULL) THEN p_vibration.v + (n_vibration.v - p_vibration.v) * (epoch_us(r."timestamp") - p_vibration.t) / (n_vibration.t - p_vibration.t) END ELSE r.vibration END AS vibration,
  CASE WHEN (r.flow_rate IS NULL OR isnan(r.flow_rate)) THEN CASE WHEN (p_flow_rate IS NOT NULL AND n_flow_rate IS NOT NULL) THEN p_flow_rate.v + (n_flow_rate.v - p_flow_rate.v) * (epoch_us(r."timestamp") - p_flow_rate.t) / (n_flow_rate.t - p_flow_rate.t) END ELSE r.flow_rate END AS flow_rate,
  r.last_maintenance_date,
  r.maintenance_type,
  r.days_since_last_maintenance,
  r."year",
  r."month",
  r."day",
  r."hour",
  r.equipment_age,
  r.efficiency,
  r.anomaly_score,
  CAST(CASE WHEN (r.temperature IS NULL OR isnan(r.temperature)) AND (p_temperature IS NOT NULL AND n_temperature IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (r.pressure IS NULL OR isnan(r.pressure)) AND (p_pressure IS NOT NULL AND n_pressure IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (r.vibration IS NULL OR isnan(r.vibration)) AND (p_vibration IS NOT NULL AND n_vibration IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (r.flow_rate IS NULL OR isnan(r.flow_rate)) AND (p_flow_rate IS NOT NULL AND n_flow_rate IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS filled
FROM r LEFT JOIN nb ON r.functional_location = nb.functional_location AND r."timestamp" = nb."timestamp"
