
SELECT * FROM fact
