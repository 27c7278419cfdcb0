SELECT rate_date, nominal, quoted_value FROM {{sources/xml_rates_scan}}
WHERE currency = 'USD' AND quoted_value IS NOT NULL
