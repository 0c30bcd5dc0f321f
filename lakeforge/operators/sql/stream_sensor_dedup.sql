
SELECT DISTINCT ON (reading_id) * FROM machine_sensor_readings
