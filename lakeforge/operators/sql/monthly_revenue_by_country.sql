
SELECT CAST(date_trunc('month', f.date) AS DATE) AS month, c.country, COUNT(DISTINCT f.order_id) AS orders,
       CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact f JOIN s_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2
