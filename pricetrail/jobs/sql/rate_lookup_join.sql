WITH rates AS MATERIALIZED {{sources/xml_rates_scan}},
dated AS (
    SELECT *, (SELECT max(rate_date) FROM rates WHERE rate_date <= '2024-06-10') AS rate_date
    FROM {{jobs/collected_at_stamp}}
)
SELECT dated.*, unit_rate AS ex_rate, try_cast(price::DECIMAL(28, 2) * unit_rate AS DECIMAL(28, 10)) AS rub
FROM dated LEFT JOIN rates USING (rate_date, currency)
