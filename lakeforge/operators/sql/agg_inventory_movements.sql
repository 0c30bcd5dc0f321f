, obs AS (
  SELECT CAST(movement_date AS DATE) AS date, product_id, movement_type, SUM(quantity) AS quantity
  FROM s_inventory
  WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND movement_type IS NOT NULL
  GROUP BY 1, 2, 3
),
d AS (SELECT DISTINCT CAST(movement_date AS DATE) AS date FROM s_inventory WHERE movement_date IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM s_inventory WHERE product_id IS NOT NULL),
t AS (SELECT DISTINCT movement_type FROM s_inventory WHERE movement_type IS NOT NULL)
SELECT d.date, p.product_id, t.movement_type, CAST(coalesce(obs.quantity, 0) AS BIGINT) AS quantity
FROM d CROSS JOIN p CROSS JOIN t
LEFT JOIN obs ON obs.date = d.date AND obs.product_id = p.product_id AND obs.movement_type = t.movement_type
