
SELECT * FROM s_order_headers
