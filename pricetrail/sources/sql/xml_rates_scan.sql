SELECT rate_date, currency, currency_name, nominal, quoted_value, unit_rate
FROM {{sources/rate_document_audit}} JOIN {{sources/rate_entries}} USING (fetch_id)
WHERE is_used
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY entry_no DESC) = 1
