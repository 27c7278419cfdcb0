SELECT rate_date, currency, count(*) AS n_rows, unit_rate
FROM (SELECT business_date AS rate_date, currency FROM {{plans/priced_rows}}
      WHERE collected_at IS NOT NULL AND currency IS NOT NULL)
LEFT JOIN {{sources/xml_rates_scan}} USING (rate_date, currency)
GROUP BY ALL
