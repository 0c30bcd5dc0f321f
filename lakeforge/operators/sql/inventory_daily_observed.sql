
SELECT CAST(movement_date AS DATE) AS date, product_id, movement_type, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM s_inventory
WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND movement_type IS NOT NULL
GROUP BY 1, 2, 3
