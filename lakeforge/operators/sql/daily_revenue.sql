
SELECT date, CAST(SUM(CAST(extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue FROM fact GROUP BY 1
