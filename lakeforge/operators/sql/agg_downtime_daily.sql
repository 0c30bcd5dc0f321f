
SELECT CAST(start_ts AS DATE) AS date, machine_id, COUNT(event_id) AS events,
       CAST(SUM(duration_mins) AS BIGINT) AS minutes_down
FROM s_downtime WHERE start_ts IS NOT NULL AND machine_id IS NOT NULL
GROUP BY 1, 2
