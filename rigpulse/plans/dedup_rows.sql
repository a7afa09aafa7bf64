-- The raw feed with rows equal in every column kept once.
SELECT DISTINCT * FROM sensor_readings
