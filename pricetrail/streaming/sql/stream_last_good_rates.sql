SELECT currency, unit_rate, rate_date, fetch_id
FROM {{sources/xml_rates_scan}} JOIN {{sources/rate_document_audit}} USING (rate_date)
WHERE is_used QUALIFY rate_date = max(rate_date) OVER ()
