, v AS (
  SELECT 1 AS position, 'dim_customers' AS "table", 'unique' AS rule, 'customer_id' AS columns,
         COUNT(*) - COUNT(DISTINCT customer_id) - MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS violations FROM s_customers
  UNION ALL SELECT 2, 'dim_products', 'unique', 'product_id', COUNT(*) - COUNT(DISTINCT product_id) - MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM s_products
  UNION ALL SELECT 3, 'orders_head', 'non_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM s_order_headers
  UNION ALL SELECT 4, 'orders_head', 'non_null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM s_order_headers
  UNION ALL SELECT 5, 'orders_head', 'non_null', 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM s_order_headers
  UNION ALL SELECT 6, 'orders_lines', 'non_null', 'order_line_id', COUNT(*) FILTER (WHERE order_line_id IS NULL) FROM s_order_lines
  UNION ALL SELECT 7, 'orders_lines', 'non_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM s_order_lines
  UNION ALL SELECT 8, 'orders_lines', 'non_null', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM s_order_lines
  UNION ALL SELECT 9, 'orders_lines', 'non_null', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM s_order_lines
  UNION ALL SELECT 10, 'fact_orders', 'non_negative', 'extended_amount', COUNT(*) FILTER (WHERE extended_amount < 0) FROM fact
)
SELECT position, "table", rule, columns, violations, violations = 0 AS passed FROM v
