WITH seen AS (
    UNPIVOT (SELECT id AS car_sk, source_filename, mark, model, engine_volume::TEXT AS engine_volume,
                    year_of_manufacture::TEXT AS year_of_manufacture
             FROM snapshot_rows)
    ON mark, model, engine_volume, year_of_manufacture INTO NAME attribute VALUE seen_value
), kept AS (
    UNPIVOT (SELECT * REPLACE (year_of_manufacture::TEXT AS year_of_manufacture) FROM dim_cars)
    ON mark, model, engine_volume, year_of_manufacture INTO NAME attribute VALUE dim_value
)
SELECT car_sk, attribute, seen_value, dim_value, count(DISTINCT source_filename) AS n_files,
       min(source_filename) AS first_file, max(source_filename) AS last_file
FROM seen JOIN kept USING (car_sk, attribute) WHERE seen_value <> dim_value GROUP BY ALL
