, pts AS (
  SELECT CASE WHEN machine_id IN (__TOKENS__) THEN NULL ELSE machine_id END AS machine_id, timestamp AS t, COUNT(*) AS n
  FROM machine_sensor_readings WHERE timestamp IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM pts WHERE machine_id IS NOT NULL WINDOW w AS (PARTITION BY machine_id ORDER BY t)
),
h AS (SELECT *, SUM(new_session) OVER (PARTITION BY machine_id ORDER BY t) AS sid FROM g)
SELECT machine_id, MIN(t) AS session_start, MAX(t) AS session_end, CAST(SUM(n) AS BIGINT) AS readings
FROM h GROUP BY machine_id, sid
