
SELECT * FROM s_order_lines
