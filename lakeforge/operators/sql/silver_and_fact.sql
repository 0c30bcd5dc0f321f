-- Silver tables and the gold order fact over raw views customers, products, order_headers,
-- order_lines, inventory_movements, machine_sensor_readings and downtime_events (DuckDB).
s_customers AS (
  SELECT customer_id,
         CASE WHEN customer_name IN (__TOKENS__) THEN NULL ELSE customer_name END AS customer_name,
         regexp_replace(lower(CASE WHEN email IN (__TOKENS__) THEN NULL ELSE email END), '__STRIP__', '', 'g') AS email,
         regexp_replace(
           array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(
             CASE WHEN country IN (__TOKENS__) THEN NULL ELSE country END, '\pL+|\PL+')], ''),
           '__STRIP__', '', 'g') AS country,
         created_date
  FROM customers
),
s_products AS (
  SELECT product_id,
         CASE WHEN sku IN (__TOKENS__) THEN NULL ELSE sku END AS sku,
         CASE WHEN product_name IN (__TOKENS__) THEN NULL ELSE product_name END AS product_name,
         CASE WHEN category IN (__TOKENS__) THEN NULL ELSE category END AS category,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price
  FROM products
),
s_order_headers AS (
  SELECT order_id, order_date, customer_id,
         CASE WHEN status IN (__TOKENS__) THEN NULL ELSE status END AS status
  FROM order_headers WHERE customer_id IS NOT NULL
),
s_order_lines AS (
  SELECT * FROM order_lines
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND quantity > 0
),
s_inventory AS (
  SELECT movement_id, product_id, movement_date,
         CASE WHEN movement_type IN (__TOKENS__) THEN NULL ELSE movement_type END AS movement_type,
         quantity
  FROM inventory_movements WHERE quantity > 0
),
s_readings AS (
  SELECT reading_id, timestamp,
         CASE WHEN machine_id IN (__TOKENS__) THEN NULL ELSE machine_id END AS machine_id,
         temp_c, vibration_g, units_per_hour
  FROM machine_sensor_readings
  WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)
    AND vibration_g IS NOT NULL AND NOT isnan(vibration_g)
    AND units_per_hour IS NOT NULL
),
s_downtime AS (
  SELECT event_id,
         CASE WHEN machine_id IN (__TOKENS__) THEN NULL ELSE machine_id END AS machine_id,
         start_ts, end_ts, duration_mins,
         CASE WHEN reason IN (__TOKENS__) THEN NULL ELSE reason END AS reason
  FROM downtime_events WHERE duration_mins > 0
),
fact AS (
  SELECT l.order_line_id, l.order_id, l.product_id, l.quantity,
         h.order_date AS date, h.customer_id, h.status, p.unit_price, p.category,
         l.quantity * p.unit_price AS extended_amount
  FROM s_order_lines l
  LEFT JOIN s_order_headers h ON l.order_id = h.order_id
  LEFT JOIN s_products p ON l.product_id = p.product_id
)
