
SELECT * FROM fact WHERE date >= TIMESTAMP '2024-02-04 00:00:00'
