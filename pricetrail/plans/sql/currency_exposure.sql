WITH totals AS (
    SELECT currency_code_foreign, count(*) AS n_versions,
           sum(price_foreign)::DECIMAL(28, 2) AS total_foreign, sum(price_rub) AS total_rub
    FROM fact_cars WHERE is_current GROUP BY ALL
), past_year AS (
    SELECT currency AS currency_code_foreign, min(unit_rate) AS low, max(unit_rate) AS high
    FROM rate_archive WHERE (SELECT max(rate_date) FROM rate_archive) - rate_date < 365 GROUP BY ALL
)
SELECT totals.*, total_rub::DOUBLE / nullif(sum(total_rub) OVER (), 0)::DOUBLE AS value_share,
       total_foreign * low AS low_rub, total_foreign * high AS high_rub
FROM totals LEFT JOIN past_year USING (currency_code_foreign)
