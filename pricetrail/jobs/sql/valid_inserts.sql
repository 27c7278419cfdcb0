SELECT DISTINCT mark, model, engine_volume, year_of_manufacture, currency, price,
       change_kind AS origin, change_id AS origin_id
FROM car_changes WHERE change_kind = 'insert' AND COLUMNS(* EXCLUDE car_id) IS NOT NULL
