, u AS (
  SELECT 'customers' AS "table", 'customer_id' AS "column", COUNT(*) AS rows, COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM customers
  UNION ALL SELECT 'products', 'product_id', COUNT(*), COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM products
  UNION ALL SELECT 'order_headers', 'order_id', COUNT(*), COUNT(DISTINCT order_id) + MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM order_headers
  UNION ALL SELECT 'order_lines', 'order_line_id', COUNT(*), COUNT(DISTINCT order_line_id) + MAX(CASE WHEN order_line_id IS NULL THEN 1 ELSE 0 END) FROM order_lines
  UNION ALL SELECT 'inventory_movements', 'movement_id', COUNT(*), COUNT(DISTINCT movement_id) + MAX(CASE WHEN movement_id IS NULL THEN 1 ELSE 0 END) FROM inventory_movements
  UNION ALL SELECT 'machine_sensor_readings', 'reading_id', COUNT(*), COUNT(DISTINCT reading_id) + MAX(CASE WHEN reading_id IS NULL THEN 1 ELSE 0 END) FROM machine_sensor_readings
  UNION ALL SELECT 'downtime_events', 'event_id', COUNT(*), COUNT(DISTINCT event_id) + MAX(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM downtime_events
)
SELECT "table", "column", rows, distinct_keys, rows - distinct_keys AS violations, rows = distinct_keys AS passed FROM u
