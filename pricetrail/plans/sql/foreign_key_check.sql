SELECT 'fact_cars' AS table_name, car_sk AS missing_key, count(*) AS n_rows,
       min(effective_from) AS first_seen, max(effective_from) AS last_seen
FROM fact_cars WHERE car_sk NOT IN (SELECT car_sk FROM dim_cars) GROUP BY ALL
UNION ALL
SELECT 'car_changes', car_id, count(*), min(changed_at), max(changed_at)
FROM car_changes WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT id FROM cars) GROUP BY ALL
