SELECT fetch_id, entry_no, currency, rate_text, unit_rate FROM {{sources/rate_entries}}
