, n AS (
  SELECT 'products' AS "table", 'unit_price' AS "column", COUNT(*) FILTER (WHERE unit_price < 0 AND NOT isnan(unit_price)) AS violations FROM products
  UNION ALL SELECT 'order_lines', 'quantity', COUNT(*) FILTER (WHERE quantity < 0) FROM order_lines
  UNION ALL SELECT 'inventory_movements', 'quantity', COUNT(*) FILTER (WHERE quantity < 0) FROM inventory_movements
  UNION ALL SELECT 'machine_sensor_readings', 'units_per_hour', COUNT(*) FILTER (WHERE units_per_hour < 0) FROM machine_sensor_readings
  UNION ALL SELECT 'downtime_events', 'duration_mins', COUNT(*) FILTER (WHERE duration_mins < 0) FROM downtime_events
  UNION ALL SELECT 'fact_orders', 'extended_amount', COUNT(*) FILTER (WHERE extended_amount < 0) FROM fact
)
SELECT "table", "column", violations, violations = 0 AS passed FROM n
