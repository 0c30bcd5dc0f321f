, d AS (
  SELECT 'customers' AS "table", (SELECT COUNT(*) FROM customers) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'products' AS "table", (SELECT COUNT(*) FROM products) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'order_headers' AS "table", (SELECT COUNT(*) FROM order_headers) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_headers) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'order_lines' AS "table", (SELECT COUNT(*) FROM order_lines) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT order_line_id FROM (SELECT DISTINCT * FROM order_lines) WHERE order_line_id IS NOT NULL GROUP BY order_line_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'inventory_movements' AS "table", (SELECT COUNT(*) FROM inventory_movements) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory_movements)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT movement_id FROM (SELECT DISTINCT * FROM inventory_movements) WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'machine_sensor_readings' AS "table", (SELECT COUNT(*) FROM machine_sensor_readings) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM machine_sensor_readings)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT reading_id FROM (SELECT DISTINCT * FROM machine_sensor_readings) WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING COUNT(*) > 1)) AS conflicting_keys
  UNION ALL
  SELECT 'downtime_events' AS "table", (SELECT COUNT(*) FROM downtime_events) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM downtime_events)) AS distinct_rows,
         (SELECT COUNT(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM downtime_events) WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1)) AS conflicting_keys
)
SELECT "table", rows, distinct_rows, rows - distinct_rows AS repeated_rows, conflicting_keys FROM d
