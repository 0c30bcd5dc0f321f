, o AS (SELECT CAST(date AS DATE) AS date, product_id, SUM(quantity) AS ordered FROM fact WHERE date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(movement_date AS DATE) AS date, product_id, SUM(quantity) AS outbound FROM s_inventory
      WHERE movement_type = 'OUTBOUND' AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.date, s.date) AS date, coalesce(o.product_id, s.product_id) AS product_id,
       CAST(coalesce(ordered, 0) AS BIGINT) AS ordered, CAST(coalesce(outbound, 0) AS BIGINT) AS outbound,
       CAST(coalesce(ordered, 0) - coalesce(outbound, 0) AS BIGINT) AS gap
FROM o FULL OUTER JOIN s ON o.date = s.date AND o.product_id IS NOT DISTINCT FROM s.product_id
