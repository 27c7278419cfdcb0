SELECT max(source_filename) AS high_water_mark FROM fact_cars HAVING count(*) > 0
