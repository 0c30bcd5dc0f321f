
SELECT p.category, COUNT(DISTINCT f.order_id) AS orders,
       CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact f JOIN s_products p ON f.product_id = p.product_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
