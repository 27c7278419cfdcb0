SELECT *, TIMESTAMP '2024-06-10 23:00:00.123456' AS collected_at FROM cars
