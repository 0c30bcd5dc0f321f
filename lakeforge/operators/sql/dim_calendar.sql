
SELECT d AS date, year(d) AS year, month(d) AS month, day(d) AS day, dayname(d) AS dow,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS d)
