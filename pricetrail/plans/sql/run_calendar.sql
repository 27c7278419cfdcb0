WITH exports AS (
    SELECT try_cast(regexp_extract(file_name, '^cars-(\d{4}-\d\d-\d\d)', 1) AS DATE) AS day,
           last_modified::DATE AS arrived
    FROM snapshot_files
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS run_date FROM exports
)
SELECT run_date, isodow(run_date) <= 5 AS export_due,
       strftime(run_date - (isodow(run_date) = 6)::INT, '%d/%m/%Y') AS rate_request,
       count(day) AS n_files, count(*) FILTER (arrived > day) AS n_late,
       export_due AND n_files = 0 AS export_missing
FROM days LEFT JOIN exports ON day = run_date
WHERE isodow(run_date) < 7 GROUP BY run_date
