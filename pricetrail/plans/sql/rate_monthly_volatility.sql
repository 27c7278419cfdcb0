WITH moves AS (
    SELECT *, ln(unit_rate / lag(unit_rate) OVER (PARTITION BY currency ORDER BY rate_date)) AS move
    FROM rate_archive WHERE unit_rate > 0
)
SELECT currency, date_trunc('month', rate_date)::TIMESTAMP AS month, count(*) AS n_quotes,
       arg_min(unit_rate, rate_date) AS open_rate, arg_max(unit_rate, rate_date) AS close_rate,
       min(unit_rate) AS min_rate, max(unit_rate) AS max_rate, stddev_samp(move) AS volatility
FROM moves GROUP BY ALL
