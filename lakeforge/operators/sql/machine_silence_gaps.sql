, pts AS (
  SELECT DISTINCT CASE WHEN machine_id IN (__TOKENS__) THEN NULL ELSE machine_id END AS machine_id, timestamp
  FROM machine_sensor_readings WHERE timestamp IS NOT NULL
),
seq AS (SELECT machine_id, lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end
        FROM pts WHERE machine_id IS NOT NULL)
SELECT machine_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60000000.0 AS gap_minutes
FROM seq WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 30 MINUTE
