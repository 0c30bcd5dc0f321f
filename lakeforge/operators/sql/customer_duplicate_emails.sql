, l AS (SELECT DISTINCT email, customer_id FROM s_customers WHERE email IS NOT NULL AND email <> '' AND customer_id IS NOT NULL)
SELECT email, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids FROM l GROUP BY 1 HAVING COUNT(*) >= 2
