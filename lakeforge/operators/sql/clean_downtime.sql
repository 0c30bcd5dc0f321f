
SELECT * FROM s_downtime
