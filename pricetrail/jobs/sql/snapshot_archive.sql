SELECT source_filename, max(collected_at)::DATE AS snapshot_date, count(*) AS n_rows,
       count(DISTINCT id) AS n_cars, sum(price)::DECIMAL(28, 2) AS price_sum
FROM (SELECT DISTINCT * FROM snapshot_rows) GROUP BY ALL
