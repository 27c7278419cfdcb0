WITH quoted AS (
    SELECT rate_date, list(currency ORDER BY currency) AS today
    FROM {{sources/xml_rates_scan}} GROUP BY rate_date
), paired AS (
    SELECT *, coalesce(lag(today) OVER (ORDER BY rate_date), today) AS earlier FROM quoted
)
SELECT rate_date, len(today) AS n_codes, array_to_string(today, ',') AS codes,
       coalesce(array_to_string([c FOR c IN today IF NOT list_contains(earlier, c)], ','), '') AS added,
       coalesce(array_to_string([c FOR c IN earlier IF NOT list_contains(today, c)], ','), '') AS dropped
FROM paired
