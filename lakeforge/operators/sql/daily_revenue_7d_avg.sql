, daily AS (
  SELECT date, SUM(CAST(extended_amount AS DECIMAL(28,6))) AS revenue FROM fact WHERE date IS NOT NULL GROUP BY 1
)
SELECT a.date, CAST(a.revenue AS DOUBLE) AS revenue,
       (SELECT CAST(SUM(b.revenue) AS DOUBLE) / 7 FROM daily b
        WHERE CAST(b.date AS DATE) BETWEEN CAST(a.date AS DATE) - 6 AND CAST(a.date AS DATE)) AS revenue_7d
FROM daily a
