, daily AS (
  SELECT product_id, CAST(movement_date AS DATE) AS date,
         SUM(CASE WHEN movement_type = 'INBOUND' THEN quantity ELSE -quantity END) AS net_change
  FROM s_inventory WHERE product_id IS NOT NULL AND movement_type IN ('INBOUND', 'OUTBOUND')
  GROUP BY 1, 2
)
SELECT product_id, date, CAST(net_change AS BIGINT) AS net_change,
       CAST(SUM(net_change) OVER (PARTITION BY product_id ORDER BY date) AS BIGINT) AS stock_on_hand
FROM daily
