
SELECT e.event_id, e.machine_id, e.start_ts, COUNT(r.timestamp) AS readings,
       CAST(SUM(CAST(r.temp_c AS DECIMAL(28,6))) AS DOUBLE) / COUNT(r.temp_c) AS avg_temp, MAX(r.temp_c) AS max_temp,
       CAST(SUM(CAST(r.vibration_g AS DECIMAL(28,6))) AS DOUBLE) / COUNT(r.vibration_g) AS avg_vibration
FROM (SELECT row_number() OVER () AS rid, * FROM s_downtime WHERE machine_id IS NOT NULL) e
LEFT JOIN (SELECT * FROM s_readings WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL) r
  ON r.machine_id = e.machine_id AND r.timestamp >= e.start_ts - INTERVAL 60 MINUTE AND r.timestamp < e.start_ts
GROUP BY e.rid, e.event_id, e.machine_id, e.start_ts
