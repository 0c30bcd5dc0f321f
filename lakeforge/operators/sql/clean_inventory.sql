
SELECT * FROM s_inventory
