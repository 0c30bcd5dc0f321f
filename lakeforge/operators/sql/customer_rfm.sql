
SELECT customer_id, MAX(date) AS last_order,
       CAST(floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - MAX(date)) / 86400000000) AS BIGINT) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency,
       CAST(SUM(CAST(extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS monetary
FROM fact WHERE customer_id IS NOT NULL AND date IS NOT NULL AND date < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
