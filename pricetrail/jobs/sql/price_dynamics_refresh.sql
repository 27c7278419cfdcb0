SELECT * FROM {{plans/monthly_report}} JOIN (
    SELECT car_sk, date_trunc('month', effective_from)::TIMESTAMP AS month,
           CASE WHEN max(load_ts) < '2024-02-15' THEN 'kept'
                WHEN min(load_ts) >= '2024-02-15' THEN 'inserted' ELSE 'updated' END AS refresh_kind
    FROM fact_cars GROUP BY ALL
) USING (car_sk, month)
