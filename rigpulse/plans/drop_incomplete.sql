-- The raw feed without rows holding a NULL in any column or a NaN in a floating column.
SELECT * FROM sensor_readings
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(efficiency) AND NOT isnan(anomaly_score)
