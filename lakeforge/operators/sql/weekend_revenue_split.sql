, cal AS (
  SELECT d AS date, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS d)
)
SELECT c.is_weekend, COUNT(*) AS lines, CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact f JOIN cal c ON f.date = c.date GROUP BY 1
