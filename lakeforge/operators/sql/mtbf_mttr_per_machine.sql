, d AS (SELECT DISTINCT * FROM s_downtime WHERE machine_id IS NOT NULL)
SELECT machine_id, COUNT(*) AS events, AVG(duration_mins) AS mttr_mins, MIN(start_ts) AS first_start, MAX(start_ts) AS last_start,
       CASE WHEN COUNT(*) > 1 THEN epoch_us(MAX(start_ts) - MIN(start_ts)) / 3600000000.0 / (COUNT(*) - 1) END AS mtbf_hours
FROM d GROUP BY 1
