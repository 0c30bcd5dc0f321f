
SELECT c.customer_id, c.customer_name,
       CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS lifetime_value
FROM fact f JOIN s_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2
