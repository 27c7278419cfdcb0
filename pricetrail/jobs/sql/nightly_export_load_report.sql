WITH opened AS MATERIALIZED {{jobs/scd2_open_versions}},
guard AS (
    SELECT count(*) = count(price_rub) AND NOT EXISTS (
        FROM fact_cars WHERE source_filename > 'cars-2024-06-10 23:00:00.123456.csv') AS is_accepted
    FROM opened
), versions AS (
    FROM fact_cars UNION ALL BY NAME FROM opened WHERE (SELECT is_accepted FROM guard)
), labels AS (
    SELECT car_sk, mark, model, year_of_manufacture FROM dim_cars
    UNION ALL
    SELECT id, mark, model, year_of_manufacture FROM cars
    WHERE id NOT IN (SELECT car_sk FROM dim_cars) AND (SELECT is_accepted FROM guard)
)
SELECT labels.*, date_trunc('month', effective_from)::TIMESTAMP AS month,
       sum(price_rub)::DOUBLE / count(*) AS avg_price, min(price_rub) AS min_price,
       max(price_rub) AS max_price, max(price_rub) - min(price_rub) AS price_range
FROM versions JOIN labels USING (car_sk) GROUP BY ALL
