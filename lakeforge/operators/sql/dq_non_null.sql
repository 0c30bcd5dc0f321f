, nn AS (
  SELECT 'customers' AS "table", 'customer_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
  UNION ALL
  SELECT 'customers' AS "table", 'customer_name' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_name IS NULL) AS violations FROM customers
  UNION ALL
  SELECT 'customers' AS "table", 'email' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE email IS NULL) AS violations FROM customers
  UNION ALL
  SELECT 'customers' AS "table", 'country' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE country IS NULL) AS violations FROM customers
  UNION ALL
  SELECT 'customers' AS "table", 'created_date' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE created_date IS NULL) AS violations FROM customers
  UNION ALL
  SELECT 'products' AS "table", 'product_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
  UNION ALL
  SELECT 'products' AS "table", 'sku' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE sku IS NULL) AS violations FROM products
  UNION ALL
  SELECT 'products' AS "table", 'product_name' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_name IS NULL) AS violations FROM products
  UNION ALL
  SELECT 'products' AS "table", 'category' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE category IS NULL) AS violations FROM products
  UNION ALL
  SELECT 'products' AS "table", 'unit_price' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS violations FROM products
  UNION ALL
  SELECT 'order_headers' AS "table", 'order_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS "table", 'order_date' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS violations FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS "table", 'customer_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_headers
  UNION ALL
  SELECT 'order_headers' AS "table", 'status' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE status IS NULL) AS violations FROM order_headers
  UNION ALL
  SELECT 'order_lines' AS "table", 'order_line_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_line_id IS NULL) AS violations FROM order_lines
  UNION ALL
  SELECT 'order_lines' AS "table", 'order_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_lines
  UNION ALL
  SELECT 'order_lines' AS "table", 'product_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM order_lines
  UNION ALL
  SELECT 'order_lines' AS "table", 'quantity' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS violations FROM order_lines
  UNION ALL
  SELECT 'inventory_movements' AS "table", 'movement_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE movement_id IS NULL) AS violations FROM inventory_movements
  UNION ALL
  SELECT 'inventory_movements' AS "table", 'product_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM inventory_movements
  UNION ALL
  SELECT 'inventory_movements' AS "table", 'movement_date' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE movement_date IS NULL) AS violations FROM inventory_movements
  UNION ALL
  SELECT 'inventory_movements' AS "table", 'movement_type' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE movement_type IS NULL) AS violations FROM inventory_movements
  UNION ALL
  SELECT 'inventory_movements' AS "table", 'quantity' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS violations FROM inventory_movements
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'reading_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE reading_id IS NULL) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'timestamp' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE timestamp IS NULL) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'machine_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE machine_id IS NULL) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'temp_c' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE temp_c IS NULL OR isnan(temp_c)) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'vibration_g' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE vibration_g IS NULL OR isnan(vibration_g)) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", 'units_per_hour' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE units_per_hour IS NULL) AS violations FROM machine_sensor_readings
  UNION ALL
  SELECT 'downtime_events' AS "table", 'event_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE event_id IS NULL) AS violations FROM downtime_events
  UNION ALL
  SELECT 'downtime_events' AS "table", 'machine_id' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE machine_id IS NULL) AS violations FROM downtime_events
  UNION ALL
  SELECT 'downtime_events' AS "table", 'start_ts' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE start_ts IS NULL) AS violations FROM downtime_events
  UNION ALL
  SELECT 'downtime_events' AS "table", 'end_ts' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE end_ts IS NULL) AS violations FROM downtime_events
  UNION ALL
  SELECT 'downtime_events' AS "table", 'duration_mins' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE duration_mins IS NULL) AS violations FROM downtime_events
  UNION ALL
  SELECT 'downtime_events' AS "table", 'reason' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE reason IS NULL) AS violations FROM downtime_events
)
SELECT "table", "column", rows, violations, violations = 0 AS passed FROM nn
