, act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month FROM fact
          WHERE customer_id IS NOT NULL AND date IS NOT NULL),
coh AS (SELECT customer_id, MIN(month) AS cohort FROM act GROUP BY 1),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS BIGINT) AS k, sz.cohort_size, COUNT(*) AS active,
       COUNT(*) / sz.cohort_size AS share
FROM act a JOIN coh c USING (customer_id) JOIN sz ON sz.cohort = c.cohort
GROUP BY 1, 2, 3
