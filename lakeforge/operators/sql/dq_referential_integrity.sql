, o AS (
  SELECT 'order_lines.order_id' AS child, 'order_headers.order_id' AS parent, COUNT(*) AS orphan_rows, COUNT(DISTINCT order_id) AS orphan_keys
    FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_lines.product_id', 'products.product_id', COUNT(*), COUNT(DISTINCT product_id)
    FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'order_headers.customer_id', 'customers.customer_id', COUNT(*), COUNT(DISTINCT customer_id)
    FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'inventory_movements.product_id', 'products.product_id', COUNT(*), COUNT(DISTINCT product_id)
    FROM inventory_movements WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
)
SELECT * FROM o
