SELECT fetch_id, entry_no, currency, rate_text FROM {{sources/rate_entries}}
