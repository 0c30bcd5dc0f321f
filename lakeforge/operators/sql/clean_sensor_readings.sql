
SELECT * FROM s_readings
