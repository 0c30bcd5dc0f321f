, per AS (
  SELECT category, product_id, CAST(SUM(CAST(extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
  FROM fact WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT category, rank, product_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM per
) WHERE rank <= 3
