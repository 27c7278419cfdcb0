SELECT * FROM (
    SELECT 'snapshot_rows' AS table_name, source_filename AS key_scope, id AS key_value,
           count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM snapshot_rows t GROUP BY ALL
    UNION ALL SELECT 'car_catalog', 'all', id, count(*), count(DISTINCT t) FROM car_catalog t GROUP BY ALL
    UNION ALL SELECT 'dim_cars', 'all', car_sk, count(*), count(DISTINCT t) FROM dim_cars t GROUP BY ALL
    UNION ALL SELECT 'fact_cars', 'all', sk, count(*), count(DISTINCT t) FROM fact_cars t GROUP BY ALL
) WHERE key_value IS NOT NULL AND n_rows > 1
