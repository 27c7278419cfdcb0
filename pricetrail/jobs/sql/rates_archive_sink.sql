SELECT * EXCLUDE (currency_name) FROM {{sources/xml_rates_scan}}
