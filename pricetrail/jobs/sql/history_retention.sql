SELECT CASE WHEN is_current THEN 'current' WHEN effective_to < '2024-01-01' THEN 'archive'
            ELSE 'recent' END AS tier,
       date_trunc('month', effective_from)::TIMESTAMP AS month, count(*) AS n_versions,
       count(DISTINCT car_sk) AS n_cars, sum(price_rub) AS total_rub
FROM fact_cars GROUP BY ALL
