
SELECT CASE GROUPING(category, month) WHEN 0 THEN 'category_month' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, month, COUNT(*) AS lines,
       CAST(SUM(CAST(extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM (SELECT category, CAST(date_trunc('month', date) AS DATE) AS month, extended_amount FROM fact)
GROUP BY ROLLUP (category, month)
