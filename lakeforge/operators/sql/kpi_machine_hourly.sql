
SELECT date_trunc('hour', timestamp) AS hour, machine_id,
       CAST(SUM(CAST(temp_c AS DECIMAL(28,6))) AS DOUBLE) / COUNT(temp_c) AS avg_temp,
       CAST(SUM(CAST(vibration_g AS DECIMAL(28,6))) AS DOUBLE) / COUNT(vibration_g) AS avg_vibration,
       CAST(SUM(units_per_hour) AS BIGINT) AS total_units
FROM s_readings WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL
GROUP BY 1, 2
