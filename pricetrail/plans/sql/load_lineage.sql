WITH times AS (
    SELECT effective_from AS load_time FROM fact_cars
    UNION SELECT effective_to FROM fact_cars WHERE effective_to IS NOT NULL
), opened AS (
    SELECT effective_from AS load_time, max(source_filename) AS source_filename, count(*) AS n
    FROM fact_cars GROUP BY ALL
), closed AS (
    SELECT effective_to AS load_time, count(*) AS n FROM fact_cars GROUP BY ALL
)
SELECT load_time, source_filename, coalesce(opened.n, 0) AS n_opened, coalesce(closed.n, 0) AS n_closed,
       (sum(n_opened - n_closed) OVER (ORDER BY load_time))::BIGINT AS n_open,
       max(source_filename) OVER (ORDER BY load_time) AS high_water_mark
FROM times LEFT JOIN opened USING (load_time) LEFT JOIN closed USING (load_time)
