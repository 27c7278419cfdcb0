SELECT * FROM dim_cars
UNION ALL
SELECT id, mark, model, engine_volume::TEXT, year_of_manufacture, collected_at
FROM snapshot_rows
WHERE COLUMNS(* EXCLUDE (currency, price)) IS NOT NULL AND id NOT IN (SELECT car_sk FROM dim_cars)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY collected_at, mark, model, engine_volume, year_of_manufacture) = 1
