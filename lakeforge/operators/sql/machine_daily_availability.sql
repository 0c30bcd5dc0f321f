, d AS (SELECT CAST(start_ts AS DATE) AS date, machine_id, SUM(duration_mins) AS minutes_down FROM s_downtime
        WHERE start_ts IS NOT NULL AND machine_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(timestamp AS DATE) AS date, machine_id, COUNT(*) AS readings FROM s_readings
      WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.date, r.date) AS date, coalesce(d.machine_id, r.machine_id) AS machine_id,
       CAST(coalesce(minutes_down, 0) AS BIGINT) AS minutes_down, coalesce(readings, 0) AS readings,
       1 - least(coalesce(minutes_down, 0), 1440) / 1440.0 AS availability
FROM d FULL OUTER JOIN r ON d.date = r.date AND d.machine_id = r.machine_id
