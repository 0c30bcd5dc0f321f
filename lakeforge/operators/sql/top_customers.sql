
SELECT c.customer_id, c.customer_name,
       CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact f JOIN s_customers c ON f.customer_id = c.customer_id
WHERE f.date >= TIMESTAMP '2024-02-04 00:00:00'
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, customer_id ASC, customer_name ASC
LIMIT 10
