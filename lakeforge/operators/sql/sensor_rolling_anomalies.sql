, one AS (SELECT DISTINCT ON (reading_id) * FROM s_readings WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL),
w AS (
  SELECT a.reading_id, a.machine_id, a.timestamp, a.temp_c, COUNT(b.temp_c) AS window_n,
         AVG(b.temp_c) AS window_mean, STDDEV_POP(b.temp_c) AS window_std
  FROM one a JOIN one b ON a.machine_id = b.machine_id
    AND b.timestamp >= a.timestamp - INTERVAL 60 MINUTE AND b.timestamp < a.timestamp
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM w WHERE window_n >= 10 AND abs(temp_c - window_mean) > 3 * window_std
