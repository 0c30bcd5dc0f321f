, totals AS (SELECT order_id, SUM(CAST(extended_amount AS DECIMAL(28,6))) AS total FROM fact GROUP BY 1)
SELECT floor(CAST(total AS DOUBLE) / 100) * 100 AS bucket, COUNT(*) AS orders, CAST(SUM(total) AS DOUBLE) AS revenue
FROM totals GROUP BY 1
