SELECT * FROM cars WHERE NOT EXISTS (FROM car_changes WHERE change_kind = 'delete' AND car_id = id)
