SELECT * REPLACE (coalesce((
    SELECT c.price FROM car_changes c
    WHERE change_kind = 'update' AND car_id = id AND c.price IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC LIMIT 1), price) AS price)
FROM cars
