SELECT *, try_cast(price_usd::DECIMAL(28, 2) * rate AS DECIMAL(28, 10)) AS price
FROM (SELECT *, (SELECT quoted_value FROM {{jobs/single_currency_rate}}
                 WHERE rate_date = '2024-05-31') AS rate
      FROM {{sources/csv_scan_delimited}})
